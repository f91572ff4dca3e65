"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Unless documented otherwise, each operator takes
a DataFrame with a long `doc_id` and a string `text`, and treats null text as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
