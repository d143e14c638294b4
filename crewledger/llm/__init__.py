"""Operators that prepare text for training language models.

Each module implements one DataFrame operator; ``jobs`` applies them to the tables in a directory.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
