"""favscope: score and curate tagged posts from their implicit feedback, on Spark.

The package loads daily dumps of posts, tags and pools, prepares model inputs
with DataFrame operations, fits a feedback regressor across executors, reports
how far each post beats or misses its expected favourites, and selects the
best posts under configurable filters.

Subpackages:

* ``sources``   - reading dumps, snapshots, CSV score files and model tables
* ``functions`` - column expressions (timestamps, tag tokens, hashing, id lists)
* ``operators`` - reusable DataFrame operators (ordered scans, ranking,
  standardisation, sampling, vocabulary, metrics, the model)
* ``plans``     - composite jobs that read a folder of tables and return results
* ``streaming`` - Structured Streaming versions of the ingest and upsert jobs
"""

__all__ = ["session"]
