"""Domain-agnostic operators that are robust to key skew."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy kernels by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
