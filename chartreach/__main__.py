"""CLI entry point for ``python -m chartreach`` and ``spark-submit``."""

import sys

from chartreach.cli import main

if __name__ == "__main__":
    sys.exit(main())
