"""Preparing text corpora for language-model training: filters, deduplication, decontamination, mixing, archives.

Code that runs on executors is sent with the tasks, so workers need only
NumPy, pyarrow and the libraries a module names, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
