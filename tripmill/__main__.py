"""Entry point for ``python -m tripmill`` and ``spark-submit``."""

import sys

from tripmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
