"""Operators that turn raw text into training data for language models.

Each operator is defined in its own module as a function that takes DataFrames and returns a
DataFrame. :mod:`feltlake.llm.queries` applies them to the tables in a directory.

All operators follow the same conventions. They read only their documented columns, so other columns
can have any name. Null text is treated as an empty string, texts are never truncated, and empty
input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
