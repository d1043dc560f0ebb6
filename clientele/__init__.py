"""Member segmentation, segment history, marketing sync and churn models on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run in Python workers, so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
