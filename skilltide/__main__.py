"""Entry point for ``python -m skilltide`` and spark-submit."""

import sys

from skilltide.cli import main

sys.exit(main())
