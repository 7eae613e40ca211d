"""Operators that turn a crawl or document table into training data for language models."""

import sys

from pyspark import cloudpickle

# Executors need no copy of this package: functions that run there are sent with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
