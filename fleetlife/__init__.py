"""Remaining-useful-life analytics for engine fleets, built on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
