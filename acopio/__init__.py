"""Spark jobs for retail sales, fixed-width card batch files and paginated music searches."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so acopio does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
