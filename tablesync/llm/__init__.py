"""Operators that turn a large table of documents into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column, and read no other columns
unless documented. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
