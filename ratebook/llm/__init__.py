"""Text corpus preprocessing for language model training.

Nothing else in ratebook depends on this package. A document is a row with an integer `doc_id` and
a `text`; either may be null or duplicated. Extra columns never affect results, whatever their
names. Offsets are zero-based and measured in code points, and span ends are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need ratebook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
