"""Operators for turning a raw corpus into training data for language models.

* ``quality``, ``language``: classifiers trained on the corpus itself.
* ``simhash``, ``minhash``, ``embeddings``: fingerprinting and near-duplicate grouping.
* ``pii``, ``licenses``, ``url_filter``: detection of content that must be excluded or redacted.
* ``mixing``, ``pieces``: source weighting and tokenization.
* ``queries``: the operators applied to a directory of the standard tables.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
