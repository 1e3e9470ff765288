"""Run a job with ``python -m tillwatch`` or ``spark-submit tillwatch/__main__.py``."""

import sys

from tillwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
