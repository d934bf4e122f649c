"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

A *document* is a row with an integer ``doc_id`` and a ``text``. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
