"""Preparation of text corpora for language-model training.

Token counts, sequence packing, exact and near-duplicate removal, subword coding, language
identification, web archives, sharding and vector search, as Spark jobs over tables of documents,
pages and vectors. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# The executors' Python workers run functions of these modules; they are shipped by value, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
