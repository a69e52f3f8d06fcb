"""CLI entry point for ``python -m tillguard`` and ``spark-submit``."""

import sys

from tillguard.cli import main

if __name__ == "__main__":
    sys.exit(main())
