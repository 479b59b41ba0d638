"""Text corpus preparation for model training: filtering, deduplication, tokenisation, packing and storage.

Documents are rows with ``doc_id`` and ``text`` columns. Spark handles partitioning, joins and aggregation; within
a task, text is processed with NumPy in chunks of a few megabytes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
