"""CLI entry point for ``python -m fadeline`` and ``spark-submit``."""

import sys

from fadeline.cli import main

if __name__ == "__main__":
    sys.exit(main())
