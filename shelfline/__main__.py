"""CLI entry point for `python -m shelfline` and spark-submit."""

import sys

from shelfline.cli import main

if __name__ == "__main__":
    sys.exit(main())
