"""CLI entry point for ``python -m textmatrix.llm`` and ``spark-submit``."""

import sys

from textmatrix.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
