"""Entry point for ``python -m casecast``."""

import sys

from casecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
