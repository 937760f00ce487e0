"""Spark jobs that turn snapshots of entity and boundary registers into clean serving tables."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
