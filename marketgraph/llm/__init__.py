"""Preparation of text corpora for language-model training. Nothing else depends on this package.

Task functions are pickled by value, so executors need the third-party dependencies but do not
need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
