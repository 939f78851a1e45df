"""Entry point for ``python -m lanegauge``; can also be passed to ``spark-submit``."""

import sys

from lanegauge.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
