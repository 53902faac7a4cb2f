"""Land a schemaless JSON topic into a table with its message metadata.

As a buffering connector does, each topic partition is flushed whenever 10,000
messages or 5 MB of values have come together, and at the latest with the
micro-batch, every 60 seconds.  A flush is a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..schemas import struct_of
from ..sources.batches import query_id, read_batches, write_batch

MAX_MESSAGES = 10_000
MAX_BYTES = 5 * 1024 * 1024
FLUSH_TRIGGER = {"processingTime": "60 seconds"}
TOPIC_SCHEMA = struct_of([("topic", T.StringType()), ("partition", T.IntegerType()), ("offset", T.LongType()),
                          ("create_time", T.TimestampType()), ("content", T.VariantType())])


def telemetry_rows(msgs: DataFrame, topic: str) -> DataFrame:
    return (msgs.where(F.col("topic") == topic)
            .select("topic", "partition", "offset", F.col("timestamp").alias("create_time"),
                    F.try_parse_json(F.col("value").cast("string")).alias("content"),
                    F.coalesce(F.octet_length("value"), F.lit(0)).alias("__bytes")))


def with_flushes(batch: DataFrame, max_messages: int, max_bytes: int) -> DataFrame:
    """Name the flush of each message; a message that reaches a limit is the last of its flush."""
    before = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    full = [F.floor(F.coalesce(F.sum(size).over(before), F.lit(0)) / limit)
            for size, limit in ((F.lit(1), max_messages), (F.col("__bytes"), max_bytes))]
    return batch.withColumn("flush", F.concat_ws("-", "partition", *full)).drop("__bytes")


def topic_table_query(source: DataFrame, topic: str, path: str, checkpoint: str, trigger: dict | None = None,
                      max_messages: int = MAX_MESSAGES, max_bytes: int = MAX_BYTES) -> StreamingQuery:
    def write(batch: DataFrame, number: int) -> None:
        write_batch(with_flushes(batch, max_messages, max_bytes), path, number, query_id(batch), ("flush",))

    return (telemetry_rows(source, topic).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or FLUSH_TRIGGER)).start())


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, TOPIC_SCHEMA).select(*TOPIC_SCHEMA.names)
