"""Entry point for ``python -m quayside``."""

import sys

from quayside.cli import main

sys.exit(main())
