"""CLI entry point for ``python -m staylens`` and ``spark-submit``."""

import sys

from staylens.cli import main

if __name__ == "__main__":
    sys.exit(main())
