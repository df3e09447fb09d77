"""Operators that turn a text corpus into training data. Nothing else in the library depends on this package.

A *word* is a run of characters other than ASCII whitespace, and null text is treated as empty. Functions that
run inside tasks are pickled by value, so executors need the third-party dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
