"""Command-line entry point; see `leadmill.cli`."""

import sys

from leadmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
