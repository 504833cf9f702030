"""Text corpus preparation for language model training.

This package is separate from the revenue analytics, which never import it. Its executor-side code
is pickled by value with each job, so executors only need the third-party libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
