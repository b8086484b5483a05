"""Network-wide traffic forecasting, capacity planning and anomaly detection on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run inside tasks are shipped with them. Executors
# need NumPy, pandas and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
