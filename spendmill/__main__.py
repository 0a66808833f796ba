"""CLI entry point for ``python -m spendmill`` and ``spark-submit``."""

from spendmill.cli import main

main()
