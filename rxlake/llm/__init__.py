"""Text preprocessing for language model training: filtering, deduplication, mixing, sharding and encoding.

Operators take a DataFrame and return it with result columns added. A result column overwrites any input column
with the same name; all other columns pass through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
