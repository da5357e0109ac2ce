"""Operators that turn a large text corpus into training data for language models.

Nothing else in the library imports this package. See the package's ``README.md`` for details.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
