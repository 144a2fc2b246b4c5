"""Recommendation, clustering and matrix analysis as PySpark jobs."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
