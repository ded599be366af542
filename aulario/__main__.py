"""Entry point for ``python -m aulario``."""

import sys

from aulario.cli import main

if __name__ == "__main__":
    sys.exit(main())
