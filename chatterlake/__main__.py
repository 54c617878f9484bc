"""CLI entry point. Run with ``python -m chatterlake`` or pass this file to ``spark-submit``."""

import sys

from chatterlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
