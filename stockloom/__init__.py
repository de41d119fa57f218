"""Inventory and replenishment analytics on Spark."""

import sys

from pyspark import cloudpickle

from stockloom.policy import Policy, ReorderRule

__all__ = ["Policy", "ReorderRule"]

# Pickle by value to ship the Arrow UDFs to the executors with their tasks, so the package only has
# to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
