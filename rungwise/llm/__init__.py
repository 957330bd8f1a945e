"""Operators that turn a crawl into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Columns added by an operator
overwrite input columns of the same name; all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
