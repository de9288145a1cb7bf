"""Spark jobs for digital-asset prices, technical indicators and news."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Helpers that run in Python workers are pickled by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
