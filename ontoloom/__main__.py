"""Entry point for ``python -m ontoloom``."""

import sys

from ontoloom.cli import main

sys.exit(main())
