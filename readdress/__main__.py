"""CLI entry point: ``python -m readdress --help``."""

import sys

from readdress.cli import main

if __name__ == "__main__":
    sys.exit(main())
