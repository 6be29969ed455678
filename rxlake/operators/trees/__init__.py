"""Three types of regression tree ensemble with a common interface, defined in `ensembles`.

Random forests and least-squares boosting use MLlib. MLlib does not support extremely randomised trees or boosting
with quantile or Huber loss, so those are implemented here using sums aggregated across Spark partitions.
"""

import sys

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
