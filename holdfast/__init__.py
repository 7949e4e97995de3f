"""Holdfast: customer lifetime value, churn risk and retention budgeting on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
