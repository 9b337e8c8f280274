"""Operators that prepare text corpora for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. README.md in this folder lists them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
