"""CLI entry point. Run it with ``python -m paysieve``, or pass this file to ``spark-submit``."""

import sys

from paysieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
