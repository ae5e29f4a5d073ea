"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column and ignores other
columns, regardless of their names. All operators follow these conventions:

* Null text is treated as empty, and long texts are never truncated.
* Every row is a document, even if its id is null or duplicated. Where order matters, documents are
  sorted by id with nulls last, then by content hash; identical rows are interchangeable.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
