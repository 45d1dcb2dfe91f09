"""Entry point for ``python -m helixrisk``."""

import sys

from helixrisk.cli import main

sys.exit(main())
