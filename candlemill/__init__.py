"""Spark pipeline that turns API responses with daily price bars into validated indicators."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
