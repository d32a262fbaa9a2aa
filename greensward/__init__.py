"""Park access analytics on Spark: measure residents' access to green space."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value with each Python task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
