"""Text corpus preprocessing operators for language model training.

Every operator takes a DataFrame of documents with a ``text`` column; those that compare or sort documents also require
an integer ``doc_id``. Unless documented otherwise, an operator returns one row per input row, preserving the input
columns and adding new ones. An added column replaces any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
