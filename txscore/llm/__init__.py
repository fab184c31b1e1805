"""Operators that prepare text for language-model training: filter, deduplicate, mix and pack.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string
``text`` and ignores all other columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
