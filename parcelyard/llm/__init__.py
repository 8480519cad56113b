"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, duplicate rows produce duplicate results, empty
input produces empty output, and all other columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
