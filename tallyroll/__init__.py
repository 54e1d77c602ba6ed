"""Spark jobs that build a bank's transaction ledger and downstream reports from change feeds."""

import sys

from pyspark import cloudpickle

# Pickle the package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
