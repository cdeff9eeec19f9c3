"""Entry point for ``python -m churnmart`` and ``spark-submit``."""

import sys

from churnmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
