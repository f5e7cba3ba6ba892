"""Text corpus preprocessing for language model training.

Functions and models used in tasks are pickled by value, so executors need numpy, pyarrow
and xxhash but do not need this package installed.
"""

from pyspark import cloudpickle

import junctura

cloudpickle.register_pickle_by_value(junctura)
