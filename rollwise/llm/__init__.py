"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator: a function from DataFrame to DataFrame, plus a
``run_<name>(spark, tables_dir)`` job that applies it to a stored table.
Functions that run inside Spark's Python workers are shipped by value, so the
executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
