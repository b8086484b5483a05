"""CLI entry point for ``python -m peakwatch`` and ``spark-submit``."""

from peakwatch.cli import main

if __name__ == "__main__":
    main()
