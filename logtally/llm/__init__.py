"""Text corpus preprocessing for language model training.

Documents are rows with a ``doc_id`` and a ``text``. Spark partitions, joins and aggregates them;
within a task, texts are processed with Arrow and NumPy in chunks of a few megabytes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
