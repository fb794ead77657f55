"""Operators for preparing text corpora: quality, duplicates, contamination, tokens, archives.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to a folder of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
