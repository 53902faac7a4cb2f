"""Text files of a folder as numbered lines, read in splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, folder: str, stored_at: str, glob: str = "*.csv") -> DataFrame:
    """file_name, line_no (from 1) and line of every file in ``folder`` that matches ``glob``.

    Large files are read in several splits at once.  Each line is stored at
    ``stored_at`` with its split and its place there; the numbers of lines in
    the splits before then give its number in the file.
    """
    (spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(folder)
     .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(stored_at))
    lines = spark.read.parquet(stored_at)
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "split").agg(F.count("*").alias("size"), F.min("place").alias("first"))
              .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))))
    return lines.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")
