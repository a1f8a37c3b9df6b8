"""blockfit: penalized and constrained linear models on Spark DataFrames.

The package fits lasso, elastic-net, ridge, bounded and ordinary least squares
models and linear support vector machines over tall tables of dense feature
vectors.  Rows are cut into blocks; each block's work runs on the executors and
only small per-block summaries (Gram matrices, local models) travel.  Consensus
ADMM rounds run as distributed jobs over a persisted per-block state table.

Subpackages:

* ``sources``   -- readers, validators and writers for the input tables
* ``functions`` -- column expressions for vectors and penalties
* ``operators`` -- table operators: statistics, matrix products, metrics
* ``plans``     -- model fitting: exact small solves and consensus ADMM
* ``streaming`` -- Structured Streaming ingest, cleaning and scoring
* ``jobs``      -- ready-to-run jobs over a folder of input tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]

# Functions that run inside Spark tasks travel by value, so executors need
# NumPy and PyArrow but not this package.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
