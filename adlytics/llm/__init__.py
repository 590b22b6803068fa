"""Operators for preparing language-model training data: archives, deduplication, scoring, mixing, packing and search."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors with the job, which therefore need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
