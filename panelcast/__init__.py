"""Forecasting and budget planning over large panels of monthly CO2 series, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors need numpy, pandas and Arrow but no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
