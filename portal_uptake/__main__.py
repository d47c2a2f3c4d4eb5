"""Entry point for ``python -m portal_uptake`` and ``spark-submit``."""

import sys

from portal_uptake.cli import main

if __name__ == "__main__":
    sys.exit(main())
