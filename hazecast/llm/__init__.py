"""Text corpus preprocessing for language model training.

Operators take DataFrames with fixed column names and ignore all other columns, regardless of
their names. Documents have `doc_id` and `text` columns; null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
