"""Preparing text and vectors for model training: filtering, de-duplication, mixing,
scoring, sharding and encoding of large document tables.

Each module holds one operator with a general interface, and a thin job of
``(spark, folder)`` that applies it to a whole table. The functions that run inside tasks
are shipped with the task by value, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
