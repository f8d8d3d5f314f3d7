"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or of pages or
vectors) and the job that applies it to a table folder.  Null texts count as
empty unless an operator says otherwise, extra columns are ignored, and an
empty table gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Ship the functions by value, so that Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
