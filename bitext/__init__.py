"""Parallel-text curation on Apache Spark.

Functions of this package that run inside Python workers (the normal-form
step, the streaming pair matcher, user steps) are pickled by value, so
workers need not have the package installed; on a cluster it may still be
shipped with ``--py-files`` as usual.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
