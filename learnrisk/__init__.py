"""learnrisk: at-risk prediction for learning-platform data on Spark.

The package turns click logs, assessment submissions and enrolment profiles
into per-student behavioural features and fixed-length event sequences,
trains and scores risk models, explains scores with per-feature attributions
and evaluates models statistically. Every operator is a function from
DataFrames to DataFrames with column names as parameters, so the plans stay
lazy and Catalyst sees the whole query.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (Arrow batch functions, state
# functions) carry the package code with them, so executors need no install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
