"""Text preprocessing for language-model training: extraction, filtering, deduplication, scoring and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
