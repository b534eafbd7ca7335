"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

The rest of the library doesn't depend on this package. Its code is pickled by value and shipped with each task, so
executors need only NumPy, pandas, PyArrow and, for the operators that count tokens, ``tokenizers``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
