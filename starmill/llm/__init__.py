"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Operators ignore all other columns,
regardless of name, and filters pass them through unchanged. Texts are never truncated, so task memory scales
only with the longest text. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
