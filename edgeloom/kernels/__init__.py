"""Array kernels that run on Arrow batches in Python workers.

They depend only on NumPy and PyArrow and are pickled by value with the task, so this package does
not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
