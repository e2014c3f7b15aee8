"""Operators that turn raw documents, pages and chats into training data for language models.

Each operator takes DataFrames and returns a DataFrame. `jobs` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
