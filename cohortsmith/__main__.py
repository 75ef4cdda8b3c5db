"""Entry point for `python -m cohortsmith` and `spark-submit`."""

import sys

from cohortsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
