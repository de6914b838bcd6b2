"""taskmill: a Spark engine for mining, querying and editing work items at scale.

The package turns source trees and todo.txt lists into task tables, answers list,
filter and statistics queries over them, applies bulk edits from a change log and
renders tasks back as todo.txt. Every operator is a plain function from DataFrames
to DataFrames, so Catalyst sees one logical plan per job.

Layout:

* ``schema``      table schemas of the workspace and of the raw inputs
* ``session``     session helpers (shared scratch folder, run settings)
* ``sources``     readers and writers: workspace tables, file trees, text sinks
* ``functions``   column expressions shared by operators (trimming, dates, todo.txt)
* ``operators``   the operators themselves: extraction, queries, statistics, ids,
                  changes, audits, similarity and sketches
* ``plans``       jobs that read a workspace folder and run operators end to end
* ``streaming``   Structured Streaming versions of the incremental jobs
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few helpers that run in Python workers (the per-file block scan, the file
# tree reader) are shipped by value, so executors need PySpark but not this
# package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["schema", "session"]
