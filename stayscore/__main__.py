"""Entry point for ``python -m stayscore`` and for ``spark-submit``."""

import sys

from stayscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
