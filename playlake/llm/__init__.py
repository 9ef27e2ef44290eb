"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

A corpus is a DataFrame with ``doc_id``, ``text`` and any additional columns. All operators follow
these conventions, in addition to those in their own docstrings:

* Null text is treated as an empty string, and text is never truncated, regardless of length.
* Invalid UTF-8 bytes never fail a job; character-level operations treat them as U+FFFD.
* Operators that score or flag documents return one row per input row, including duplicates, with
  the result columns appended to the input columns. A result column replaces an input column of
  the same name; no other column names are reserved.
* Empty input produces an empty result with the usual schema.
* The input is scanned multiple times rather than materialized, so it must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors need only the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
