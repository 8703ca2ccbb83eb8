"""Operators that prepare a text corpus for training language models.

They take a table of documents with an integer ``doc_id`` and a ``text`` column. Nulls and duplicate rows are
allowed. Other columns are passed through, unless an output column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
