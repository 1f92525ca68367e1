"""Entry point for ``python -m logtally``."""

import sys

from logtally.cli import main

sys.exit(main())
