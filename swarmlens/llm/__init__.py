"""Text corpus preparation for language model training."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
