"""CLI entry point for ``python -m tallymine`` and ``spark-submit``."""

import sys

from tallymine.cli import main

sys.exit(main())
