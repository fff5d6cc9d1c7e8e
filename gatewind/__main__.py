"""Entry point for `python -m gatewind` and for `spark-submit`."""

import sys

from gatewind.cli import main

sys.exit(main())
