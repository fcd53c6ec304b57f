"""RDF parsing steps that cannot be expressed in SQL and run on Arrow batches inside Spark tasks."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
