"""CLI entry point for `python -m fleetgauge` and `spark-submit`."""

import sys

from fleetgauge.cli import main

sys.exit(main())
