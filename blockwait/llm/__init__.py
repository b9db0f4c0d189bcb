"""Prepare text corpora for training language models: filter, deduplicate, mix, pack and shard them.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and follows these rules:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null ``doc_id`` are dropped because they can't be referenced.
- Columns that an operator doesn't explicitly use are ignored, regardless of their names.
- Empty input produces empty output.

Each operator documents how it breaks ties and handles duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
