"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface on DataFrames and one
query function ``(spark, tables_dir) -> DataFrame`` that applies it to the
``documents`` table.  Nothing else in the library imports this package.
"""
