"""Results that arrive in batches, on plain Parquet and with Spark's own writer.

A batch overwrites the partition that carries its number and leaves all others
alone.  So a batch that is repeated after a failure replaces its own rows and
never adds to them.  Readers take the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.changes import newest_per_key
from . import files

#: The writer (a streaming query's id), its batch, and when it was written.
WRITER, BATCH, WRITTEN_AT = "written_by", "batch", "written_at"


def write_batch(rows: DataFrame, path: str, batch: int, writer: str = "job", parts: tuple[str, ...] = ()) -> None:
    """Store ``rows`` as batch number ``batch`` of ``writer``, in folders by the columns ``parts``."""
    (rows.withColumns({WRITTEN_AT: F.current_timestamp(), WRITER: F.lit(writer), BATCH: F.lit(batch)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(WRITER, BATCH, *parts).parquet(path))


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query that hands over ``batch``; a restart keeps it, a new checkpoint has another."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches; none if nothing was written yet."""
    schema = T.StructType([*schema.fields, T.StructField(WRITTEN_AT, T.TimestampType()),
                           T.StructField(WRITER, T.StringType()), T.StructField(BATCH, T.LongType())])
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def newest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                order: tuple[str, ...] = ()) -> DataFrame:
    """For each key, the row with the greatest ``order``; of equal ones, the one written last."""
    rows = read_batches(spark, path, schema)
    return newest_per_key(rows, keys, [F.col(c) for c in (*order, WRITTEN_AT, BATCH)],
                          [n for n in schema.names if n not in keys])
