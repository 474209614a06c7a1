"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty. Text is never truncated, and task memory scales linearly with the
  size of the document.
- Rows with a null id are dropped. Rows are deduplicated by id, keeping the lexicographically
  greatest text.
- Other columns are never read, so they cannot cause name collisions.
- Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value into the query plan, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
