"""tessera: tables, text features and message streams on Spark DataFrames.

The package is organised by role:

* ``tessera.functions`` - column expressions (splitting, trimming, strict integer
  parsing, feature hashing, exact averages).
* ``tessera.sources`` - readers that turn stored lines, JSON documents and broker
  messages into typed DataFrames, with quarantine of lines that do not fit.
* ``tessera.operators`` - DataFrame-to-DataFrame transforms: tokenising, word counts,
  routing and record parsing, custom averages, TF-IDF, sliding-window panes.
* ``tessera.sinks`` - Parquet, text, JDBC, broker and console writers.
* ``tessera.streaming`` - Structured Streaming jobs built from the operators.
* ``tessera.plans`` - ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"

import sys as _sys

# Python functions that run inside Spark tasks (Arrow UDFs, mapInArrow, foreachBatch
# helpers) are shipped by value, so executors need no installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
