"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write (sinks, merged tables, checkpoints) do so under the session's
``spark.checkpoint.dir`` and return what they read back.
"""
