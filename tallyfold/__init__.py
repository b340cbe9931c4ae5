"""tallyfold: feature preparation, model fitting and evaluation as Spark jobs.

Functions that run Python on executors (grouped pandas functions) are defined in
this package. Their code is sent with each task by value, so executors need no
installed copy of the package.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]
