"""Message topics as batch tables or streams.

In production the topics come from a Kafka-compatible broker
(``format("kafka")`` with ``subscribe``, ``startingOffsets`` and
``failOnDataLoss``).  The same seven columns can also be read from Parquet
files, as a table or as a file stream, which is how the jobs are exercised
offline; the Kafka connector jar is not part of a plain Spark install.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import MESSAGE_SCHEMA
from .tables import read_table

#: File streams skip files a week older than the newest one unless told otherwise.
ANY_AGE = "36500d"


def read_messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A message table (key, value, topic, partition, offset, timestamp, timestampType)."""
    return read_table(spark, tables_dir, name)


def stream_message_files(spark: SparkSession, folder: str, glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of messages arriving in ``folder`` as a stream (oldest first)."""
    reader = (spark.readStream.format("parquet").schema(MESSAGE_SCHEMA)
              .option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_kafka(spark: SparkSession, servers: str, topics: str, starting: str = "earliest",
                 fail_on_data_loss: bool = False,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to broker topics; needs the spark-sql-kafka package on the classpath."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
