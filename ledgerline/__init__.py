"""ledgerline: deposit and lending book jobs on Spark.

Every job is a function from DataFrames to DataFrames.  Tables are read with
declared schemas (``ledgerline.sources``), row rules live in
``ledgerline.rules``, order-dependent postings in ``ledgerline.operators``,
multi-step batch jobs in ``ledgerline.plans`` and stream jobs in
``ledgerline.streaming``.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (folds, stream state) are shipped by value,
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
