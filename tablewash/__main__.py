"""CLI entry point for ``python -m tablewash`` and ``spark-submit``."""

from tablewash.cli import main

if __name__ == "__main__":
    main()
