"""Entry point for `python -m rxlake` and `spark-submit`."""

import sys

from rxlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
