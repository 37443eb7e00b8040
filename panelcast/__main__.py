"""CLI entry point for ``python -m panelcast``, also usable as the spark-submit application file."""

import sys

from panelcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
