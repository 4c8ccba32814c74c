"""Entry point for ``python -m crewledger`` and ``spark-submit``."""

import sys

from crewledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
