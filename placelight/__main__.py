"""CLI entry point for ``python -m placelight`` and ``spark-submit``."""

from placelight.cli import main

main()
