"""Entry point for ``python -m civistrata`` and ``spark-submit``."""

import sys

from civistrata.cli import main

sys.exit(main())
