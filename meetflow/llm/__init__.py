"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``queries`` applies them to a dataset folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them: executors need its third-party
# libraries, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
