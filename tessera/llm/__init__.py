"""Preparation of text corpora for language-model training.

Every module holds one operator on a table of documents: quality rules,
near-duplicate and substring removal, mixing, tokenising, scoring and
archives. Functions that run inside tasks are shipped to the executors by
value, so executors need the libraries in use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
