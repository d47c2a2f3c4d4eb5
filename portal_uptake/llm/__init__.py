"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``, and documents how it handles null ids, duplicate rows
and ties. The following rules apply to all operators:

- Null text is treated as an empty string. Long texts are never truncated, but each must fit in a single task.
- Other columns are ignored unless a parameter references them, so their names and null values have no effect.
  Operators that return documents pass these columns through unchanged, except that ``n_chars`` is kept in sync with
  the text.
- Empty input produces an empty result with the usual output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
