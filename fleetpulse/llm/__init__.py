"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
``documents``, ``conversations`` and ``embeddings`` tables of a data folder.

Functions of this package travel to the executors by value, so a cluster needs
only the libraries they use, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
