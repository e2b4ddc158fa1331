"""Domain-agnostic distributed operators that take and return DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
