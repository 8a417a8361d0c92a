"""Training data preparation for language models: archives, filters, deduplication and packing.

Nothing else in the library depends on this package. Its task code is pickled by value and
shipped with each job, so executors need only the third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
