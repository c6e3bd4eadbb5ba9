"""Entry point for `python -m martwright` and for `spark-submit`."""

import sys

from martwright.cli import main

sys.exit(main())
