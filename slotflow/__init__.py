"""Batch and streaming Spark jobs for quarter-hour vehicle counts from road detectors."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers that run on executors are serialized with their tasks
# and this package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
