"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. ``jobs`` applies each operator to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
