"""Preparing text for training language models: one module for each operation.

Every operation takes DataFrames and plain parameters. Beside it, each module has a
job over a folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# The package's functions travel with the tasks that call them, so that executors need
# only the public libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
