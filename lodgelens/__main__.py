"""Entry point for ``python -m lodgelens`` and ``spark-submit``."""

import sys

from lodgelens.cli import main

sys.exit(main())
