"""Operators for preparing text and embeddings as training data.

The functions that run inside Python workers are shipped by value, so workers
need numpy, pandas and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
