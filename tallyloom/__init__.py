"""Graph analytics, corpus statistics, training-data preparation and model evaluation on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
