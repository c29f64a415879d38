"""Operators that turn a corpus of documents into training data for language models.

All operators follow three conventions. Empty input produces empty output. An added column replaces
any input column of the same name, and all other input columns are preserved regardless of their
names. Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
