"""CLI entry point for ``python -m postpulse`` and ``spark-submit``."""

from postpulse.cli import main

main()
