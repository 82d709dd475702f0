"""Nearest-neighbor regression and model evaluation on Spark DataFrames.

Operators take and return *labeled vectors*: DataFrames with the columns ``id`` (bigint, unique),
``features`` (array<double>) and ``label`` (double). Other columns are passed through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
