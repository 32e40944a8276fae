"""Ratings analytics and travel destination recommendations on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the executor-side NumPy helpers by value, so executors need NumPy and Arrow but do not need
# this package installed. This does not apply to broadcast variables, which must not be instances of
# the package's classes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
