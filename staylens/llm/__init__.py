"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. See its ``README.md`` for an overview.
"""

from pyspark import cloudpickle

import staylens

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(staylens)
