"""Corpus preparation for language-model training: filtering, deduplication, tokenisation, sharding and manifests.

Document operators require the columns ``doc_id`` and ``text``. They preserve all input rows, including
duplicates, and all input columns, and add their result columns. A result column overwrites an input
column of the same name; no other names are reserved. Null text is treated as empty, and empty input
produces an empty result with the usual schema. Manifests and their proofs are separate tables,
and windowed infilling returns one row per window.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
