"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function from DataFrames to DataFrames, plus
the small numpy helpers its tasks run.  The functions that run on executors are
shipped by value, so only the submitting process needs this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
