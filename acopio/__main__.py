"""Entry point for ``python -m acopio`` and for ``spark-submit``."""

import sys

from acopio.cli import main

if __name__ == "__main__":
    sys.exit(main())
