"""Preparation of text corpora for language-model training: clean, deduplicate, mix, shard, pack, audit."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
