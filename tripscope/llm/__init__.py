"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- Text is never truncated, regardless of length.
- Each input row produces one output row, even with duplicate rows, duplicate IDs or null IDs.
- Other columns pass through unchanged, but an output column overwrites one of the same name.
- Empty input produces an empty DataFrame with the usual schema.

Operators that run Python lower the session's Arrow batch size, unless it was set explicitly.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
