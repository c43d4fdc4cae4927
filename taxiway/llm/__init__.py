"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Each operator is a DataFrame function in its own module, and ``jobs`` applies the operators to a
dataset's tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
