"""Domain-agnostic table operators that take DataFrames and column names."""

import sys

from pyspark import cloudpickle

# Some operators run numpy inside tasks. Pickle their code by value so that this package doesn't
# need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
