"""Text and embedding preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Documents have the columns ``doc_id`` and ``text``. Vectors have the columns ``vec_id`` and ``embedding``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
