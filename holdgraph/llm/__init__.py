"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Other
columns may have any name: reports ignore them, and filters pass them through. Empty inputs produce
empty results, text is never truncated, and null text is treated as an empty string. Each operator
documents how it handles null ids, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
