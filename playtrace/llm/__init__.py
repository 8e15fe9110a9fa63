"""Operators that prepare a text corpus for training language models.

They read a table of documents with `doc_id` and `text`; some also use `lang` and `source`. Null
text is treated as empty, and columns that an operator does not reference never affect it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
