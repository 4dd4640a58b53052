"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. ``documents`` defines the conventions shared by all text operators, and
``queries`` applies each operator to its input table. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
