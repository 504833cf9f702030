"""CLI entry point for ``python -m revloom`` and ``spark-submit``."""

import sys

from revloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
