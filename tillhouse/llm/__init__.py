"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Both may contain nulls and duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
