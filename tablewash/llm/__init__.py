"""Operators that prepare a text corpus for training language models.

Documents are read from the ``doc_id`` and ``text`` columns. Spark handles partitioning, shuffles and
joins; within a task, NumPy and Arrow process text in batches of half a megabyte.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
