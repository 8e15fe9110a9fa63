"""Readers for tables, dictionaries, labels, directories of CSV files and archives."""

import sys

from pyspark import cloudpickle

# The few functions that run on executors are defined in this package. Pickle them by value so
# executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
