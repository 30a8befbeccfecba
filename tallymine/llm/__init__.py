"""Training data preparation for language models: filtering, deduplication, formatting and tokenization.

Unless documented otherwise, an operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``, and:

- treats null text as empty, and never truncates a text;
- treats rows with a duplicate or null ``doc_id`` as distinct documents if their texts differ;
- returns an empty result with the usual schema for empty input;
- ignores other columns regardless of their names, and passes them through unchanged when it returns documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
