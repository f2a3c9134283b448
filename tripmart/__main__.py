"""CLI entry point for ``python -m tripmart`` and ``spark-submit tripmart/__main__.py``."""

import sys

from tripmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
