"""CLI entry point for ``python -m marketlens`` and ``spark-submit``."""

import sys

from marketlens.cli import main

sys.exit(main())
