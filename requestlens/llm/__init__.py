"""Preparation of text corpora for language-model training: cleaning, matching, packing."""

import sys

from pyspark import cloudpickle

# Workers get the functions with the code they need; executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
