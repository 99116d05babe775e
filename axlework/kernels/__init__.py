"""NumPy and Arrow kernels that run inside Spark tasks, on rows that Spark has already grouped.

They are pickled by value, so executors need NumPy and Arrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
