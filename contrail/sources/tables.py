"""Readers for the warehouse tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import files


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from a folder of tables.

    Column pruning and filter pushdown reach the scan because the result is an
    ordinary Parquet relation.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder that holds a table's files, and the pattern of their names, as file streams take them.

    A table is one Parquet file or a folder of them.
    """
    path = table_path(tables_dir, name)
    return (path, "*") if files.is_folder(spark, path) else (tables_dir, f"{name}.parquet")
