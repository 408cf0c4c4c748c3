"""Structured Streaming jobs that resume from their output directory with exactly-once semantics."""
