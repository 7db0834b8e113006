"""Entry point for `python -m ridestitch` and `spark-submit`."""

import sys

from ridestitch.cli import main

if __name__ == "__main__":
    sys.exit(main())
