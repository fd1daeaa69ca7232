"""Entry point for ``python -m slotflow`` and ``spark-submit``."""

import sys

from slotflow.cli import main

sys.exit(main())
