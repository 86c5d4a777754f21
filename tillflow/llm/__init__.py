"""Operators that prepare text for training language models: filter, deduplicate, decontaminate, score and mix.

Each operator takes DataFrames with a `text` column; `queries` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas and pyarrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
