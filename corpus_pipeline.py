"""Prepare the documents table for training, stage by stage.

Low-quality documents go, one document of each group of near duplicates stays,
passages that repeat across the corpus and benchmark text are cut out, and the
rest is packed into training sequences.  Each stage's result is stored as
Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import compression_quality, decontaminate, near_duplicates, packing, repeated_passages
from contrail.session import new_work_dir
from contrail.sources.tables import read_table


#: Rows that go to a Python worker at once.  Texts can be long, and one executor runs all stages.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand over texts in small Arrow batches, from now on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    small_batches(spark)
    model = compression_quality.train(docs, read_table(spark, tables_dir, "labels"))
    return compression_quality.accepted(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows may lack a doc_id or share one, so a hash of id and text stands in for
    the id in the search.  A repeated row stays once.
    """
    small_batches(spark)
    keyed = docs.select("*", F.xxhash64("doc_id", "text").alias("__row_key"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("__row_key").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("__row_key"), "component_id").distinct()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row_key")
    kept = (keyed.select("doc_id", "__row_key").join(members, "__row_key")
            .groupBy("component_id").agg(F.min(first).alias("first")).select("first.__row_key"))
    return (keyed.join(kept, "__row_key", "left_semi").dropDuplicates(["__row_key"])
            .drop("__row_key"))


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without long passages that occur more than once."""
    small_batches(spark)
    return repeated_passages.without_repeats(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without text of the benchmark."""
    small_batches(spark)
    return decontaminate.decontaminated(
        docs, decontaminate.automata(read_table(spark, tables_dir, "benchmark")))


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    small_batches(spark)
    return packing.packed(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_text),
    ("packing", in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
