"""Candlemill: price-bar ETL and analytics with data quality gates on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "1.0.0"

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
