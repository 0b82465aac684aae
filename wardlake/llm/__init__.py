"""Prepare a text corpus for language model training: filter, deduplicate, redact, score, encode and pack.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they
document, so extra columns can have any name. Null text is treated as empty, texts are never truncated, and empty input
produces empty output. Each operator documents how it handles null and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
