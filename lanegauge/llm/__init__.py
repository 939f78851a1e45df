"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its operators read only the columns they
reference explicitly, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
