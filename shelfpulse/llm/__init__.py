"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators are DataFrame-to-DataFrame transformations;
`queries` applies each of them to a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
