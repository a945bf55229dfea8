"""Entry point for ``python -m commentmill``."""

import sys

from commentmill.cli import main

sys.exit(main())
