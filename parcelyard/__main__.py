"""CLI entry point for ``python -m parcelyard`` and ``spark-submit``."""

from parcelyard.cli import main

if __name__ == "__main__":
    main()
