"""Link card transactions to CRM accounts on Spark, and measure the value of account management."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.2"

# Pickle the NumPy helpers by value with the tasks that use them, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
