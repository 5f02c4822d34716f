"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or web pages): licence
scans, benchmark decontamination, quality rules, language identification,
sharding, near-duplicate joins, sequence packing, secret scans, text extraction
and language-model scores. `queries` applies them to the corpus tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry these modules' functions with them, so executors need only the libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
