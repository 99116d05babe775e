"""Operators that prepare text for language-model training: filtering, deduplication, mixing and packing.

Each operator selects only the columns it needs and returns a narrow DataFrame of decisions, so other columns
cause no name collisions and are never shuffled.

Functions that run inside tasks are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
