"""Operators that turn a crawl into training data for language models.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
