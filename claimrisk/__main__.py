"""Entry point for ``python -m claimrisk`` and ``spark-submit``."""

import sys

from claimrisk.cli import main

sys.exit(main())
