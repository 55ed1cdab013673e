"""DataFrame operators that keep results exact and partitions balanced under heavy key skew."""

from pyspark import cloudpickle

from cupel.operators import flattening

# Pickle the flattening module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(flattening)
