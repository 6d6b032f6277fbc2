"""cellstream: message-log ingestion and versioned wide-column tables on Spark.

The library is a set of functions from DataFrames to DataFrames, plus a few
jobs that run them as Structured Streaming queries or write tables:

* ``sources``   -- reading a partitioned message log (files or Kafka), offset
  snapshots, catalog and JDBC tables; publishing records to a topic.
* ``functions`` -- column expressions: text decoding and Java-style splitting,
  time-and-port row keys, strict number parsing, telemetry JSON parsing.
* ``operators`` -- DataFrame operators: capped batches and offset ranges,
  word counts, offset bookkeeping, log health reports, cell-table resolution
  (deletes, version ties, version limits), typed views, sketches.
* ``streaming`` -- micro-batch runners with checkpoints, idempotent sinks and
  the stateful streaming jobs.
* ``plans``     -- named end-to-end jobs that take a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
