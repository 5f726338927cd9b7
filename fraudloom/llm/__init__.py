"""Operators that turn a text corpus into training data for language models.

A corpus is a table with `doc_id` and `text` columns. Each operator reads only its documented
columns, so extra columns never conflict with it, regardless of name. Operators that return
documents pass extra columns through unchanged. Null text is treated as empty, and empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
