"""CLI entry point for ``python -m swarmlens`` and ``spark-submit``."""

from swarmlens.cli import main

if __name__ == "__main__":
    main()
