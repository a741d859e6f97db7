"""Preparation of text for training language models, one operator per module."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
