"""contrail: flight-operations analytics on Apache Spark.

The package lands change-data streams and CSV exports of an operational
flights table, reduces changes to live flights, builds and incrementally
refreshes a star schema, checks freshness and integrity, and computes delay,
cancellation and route metrics in batch and in Structured Streaming windows.

Layout:

* ``functions``  - scalar ``Column`` expressions (decoders, date/time parts,
  JSON type checks).
* ``sources``    - readers for tables, message topics and CSV line files.
* ``operators``  - DataFrame -> DataFrame transforms (staging, change
  reduction, dimensions, fact, quality checks, dashboards, route metrics,
  keyed tables).
* ``streaming``  - Structured Streaming jobs (landing, live state, route
  windows, topic landing).
* ``plans``      - runnable jobs that wire sources, operators and sinks; each
  takes ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
