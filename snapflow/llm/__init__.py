"""Preparation of language-model training text: filtering, deduplication, privacy, tokens, packing."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run on executors travel with the job, so executors need no copy of the package.
register_pickle_by_value(sys.modules[__name__])
