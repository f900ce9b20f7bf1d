"""Entry point for ``python -m tablesync`` and ``spark-submit``."""

from tablesync.cli import main

if __name__ == "__main__":
    main()
