"""eventflow: event and log analytics as plain Spark DataFrame functions.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the same code runs on a laptop or a
large cluster.  Sub-packages:

- ``sources``: table and stream readers (Parquet tables, text, socket, Kafka).
- ``functions``: column-level parsing of lines, words, pairs, events and JSON.
- ``operators``: keyed running state, count and time windows, watermarks,
  relational helpers, wide-column cells, account and state-machine replays.
- ``sinks``: text, bucketed and keyed file output, size-rolled parts, Kafka
  and search-index delivery.
- ``streaming``: Structured Streaming forms of the stateful operators and the
  checkpointed end-to-end jobs.
- ``plans``: the named jobs over the project's tables, each a function of
  ``(spark, base_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
