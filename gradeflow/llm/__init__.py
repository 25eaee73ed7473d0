"""Operators that prepare text corpora for training language models.

Functions that run inside tasks are sent along with the tasks, so executors need
numpy, pyarrow and tokenizers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
