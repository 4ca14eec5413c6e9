"""Quote feeds, price marts and forecasts for many series at once, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their
# tasks. Executors then need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
