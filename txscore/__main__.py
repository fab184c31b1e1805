"""Command-line entry point."""

import sys

from txscore.cli import main

sys.exit(main())
