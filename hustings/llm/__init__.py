"""Text preprocessing for LLM training: filtering, deduplication, tokenization and search.

The operators expect ``doc_id`` and ``text`` columns. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
