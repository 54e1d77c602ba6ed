"""Entry point for ``python -m tallyroll`` and ``spark-submit``."""

from tallyroll.cli import main

if __name__ == "__main__":
    main()
