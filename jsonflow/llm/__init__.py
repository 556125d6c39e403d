"""Operators that prepare a text corpus for training language models.

The functions that run in Python workers are sent there by value, so executors need numpy, pyarrow
and the tokenizer libraries, but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
