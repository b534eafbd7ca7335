"""CLI entry point for ``python -m bounceback`` and ``spark-submit``."""

import sys

from bounceback.cli import main

sys.exit(main())
