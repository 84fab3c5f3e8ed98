"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Its operators read the columns `doc_id` and
`text` (`vec_id` and `embedding` for vectors, `item_id` and `text` for benchmarks).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
