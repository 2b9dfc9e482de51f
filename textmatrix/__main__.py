"""CLI entry point for ``python -m textmatrix`` and ``spark-submit``."""

import sys

from textmatrix.cli import main

if __name__ == "__main__":
    sys.exit(main())
