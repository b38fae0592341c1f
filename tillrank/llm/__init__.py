"""Operators that prepare text corpora for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* All input rows and columns are returned, with the result columns added. A result column replaces
  an input column of the same name; no other names can collide.
* Null text is treated as empty, and empty input produces an empty result with the usual schema.
* Documents are ordered by ``doc_id``, nulls last. Ties are broken by a hash of the text.
* Rows with the same id and text are duplicates of one document, and get the same results.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
