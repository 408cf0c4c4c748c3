"""End-to-end jobs run by the CLI. Each reads its inputs and writes to an output directory."""
