"""Distance-based outliers, k-center clustering and frequent items on Spark tables and streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
