"""The array routines that the corpus operators run inside tasks.

They travel with the task, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
