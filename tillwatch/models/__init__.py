"""Spark jobs for training, scoring, explaining and saving tree models.

Rows stay on the executors, where Arrow batches are processed with NumPy. Only models and fixed-size
aggregates are collected to the driver.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
