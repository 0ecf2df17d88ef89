"""Operators that prepare a text corpus for training language models.

Each module implements one operator, whose public functions take and return DataFrames; ``queries`` applies them
to the tables in a folder. ``arrays``, ``words``, ``census`` and ``frames`` contain shared helpers.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
