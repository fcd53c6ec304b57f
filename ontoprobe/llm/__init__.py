"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text``. Operators read only those two columns, so other columns
may have any name. Empty input produces an empty result with the usual schema. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
