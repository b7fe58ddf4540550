"""Entry point for `python -m shelflife` and for `spark-submit`."""

import sys

from shelflife.cli import main

if __name__ == "__main__":
    sys.exit(main())
