"""CLI entry point for ``python -m mizzle`` and ``spark-submit``."""

from mizzle.cli import main

if __name__ == "__main__":
    main()
