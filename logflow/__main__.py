"""Entry point for ``python -m logflow``."""

import sys

from logflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
