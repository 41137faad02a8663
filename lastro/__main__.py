"""CLI entry point for ``python -m lastro`` and ``spark-submit``."""

import sys

from lastro.cli import main

if __name__ == "__main__":
    sys.exit(main())
