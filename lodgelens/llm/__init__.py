"""Prepare text for language model training: filter, deduplicate, search, mix and tokenise.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. If an operator passes them through, its output columns
  overwrite input columns of the same name.
- Ties are broken by the smallest ``doc_id``, and results are independent of partitioning.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
