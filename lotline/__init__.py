"""Supply-chain KPIs on Spark: from raw order and batch extracts to conformed measures."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
