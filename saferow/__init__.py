"""saferow: turn messy wide equipment records into scored, analysis-ready tables on Spark.

The package cleans raw records, melts attribute columns into a long table, labels
free text on an ordinal scale (plain-token rules first, a cached pluggable
classifier for the rest), rolls the labels up into a score per entity and then
computes trends, stratified correlations, regression models and flat exports.
Vehicle equipment against crash-test ratings is the worked configuration
(`saferow.vehicles`).
"""

import sys

from pyspark import cloudpickle

# Ship this package's Python helpers (UDFs, the classifier runner) with the
# tasks that use them, so executors need no separate install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming", "vehicles"]
