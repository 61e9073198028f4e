"""Operators for preparing language-model training text: de-duplication, quality, scoring, tokens and packing.

The functions that run inside Spark tasks are shipped with the job, so workers need the third-party
libraries (numpy, pyarrow, tokenizers) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
