"""Text preprocessing for language-model training: filtering, deduplication, mixing and encoding.

Nothing else in the library imports this package. Unless documented otherwise, its operators take
DataFrames with a long ``doc_id`` and a string ``text`` column, and ignore any other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
