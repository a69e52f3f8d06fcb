"""Fraud features, models and monitoring for card payments, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
