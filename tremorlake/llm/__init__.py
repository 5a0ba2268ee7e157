"""Operators that prepare a text corpus for training a language model. Nothing else in the library uses them.

Task code is pickled by value, so executors don't need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
