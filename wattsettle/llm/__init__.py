"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Each operator selects only the columns it needs, usually ``doc_id`` and ``text``, and returns a new
DataFrame. Extra input columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
