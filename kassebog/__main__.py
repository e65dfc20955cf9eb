"""CLI entry point for ``python -m kassebog`` and ``spark-submit``."""

import sys

from kassebog.cli import main

sys.exit(main())
