"""Retail sales warehousing on Spark: from CSV files to a star schema and published reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise this package's task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
