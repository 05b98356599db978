"""tabwise: automatic profiling, preparation and modelling of tabular data on Spark.

Given an unfamiliar table the library profiles its columns, detects the
timestamp, target and identifier columns, cleans and encodes features, makes
reproducible time-ordered or stratified splits, tunes gradient-boosted trees
with MLlib and returns predictions, metrics and diagnostics as DataFrames.

Subpackages:

* ``functions``: column expressions (missing-value tokens, timestamp parsing,
  seeded hashing, naming rules).
* ``sources``: readers and writers (the readings feed, uploaded CSV files,
  CSV sinks).
* ``operators``: DataFrame -> DataFrame building blocks (profiling, cleaning,
  fitted feature stages, splits, metrics, diagnostics, models, search).
* ``plans``: end-to-end jobs composed from the operators.
* ``streaming``: Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
