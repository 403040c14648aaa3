"""CLI entry point for ``python -m spokecast`` and ``spark-submit``."""

from spokecast.cli import main

if __name__ == "__main__":
    main()
