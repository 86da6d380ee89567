"""CLI entry point for ``python -m lendlake`` and ``spark-submit``."""

from lendlake.cli import main

if __name__ == "__main__":
    main()
