"""Prepare a text corpus for training a language model: filter, deduplicate, mix and shard it.

Operators take DataFrames and read only the columns listed in their docstrings, so other columns
may have any name. Null text is treated as empty, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
