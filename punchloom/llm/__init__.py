"""LLM training data preparation: text extraction, filtering, deduplication and mixing.

The operators take and return DataFrames, and ``jobs`` runs them on a directory of tables. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
