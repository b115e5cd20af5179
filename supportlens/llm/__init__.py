"""Operators that prepare text corpora for training language models.

Functions that run in tasks are sent there with their code, so executors need the
libraries that this package uses but no copy of the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
