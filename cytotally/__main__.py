"""CLI entry point: ``python -m cytotally`` or ``spark-submit cytotally/__main__.py``."""

from cytotally.cli import main

main()
