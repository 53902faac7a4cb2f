"""Groups of nearly equal documents, by circulant MinHash and exact verification.

Two documents are linked if the Jaccard similarity of their shingle sets
reaches a threshold.  Equal sets form one class from the start.  Classes that
agree on all rows of a signature band meet in a bucket; the bucket's most
central members (those with the most company in all their buckets) are
compared with every other member on the full sets.  A bucket of n classes
therefore costs about ``leaders`` times n comparisons, not n squared, and its
links still join it into one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .components import smallest_reachable
from .shared import stored
from .shingles import CirculantMinHash, shingle_sets

#: With 34 bands of 6 rows, two sets of similarity 0.85 miss each other once in 10 million pairs.
BANDS, ROWS = 34, 6


def _set_key(elements) -> bytes | None:
    return xxhash.xxh3_128_digest(elements.tobytes()) if len(elements) else None


def signed(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and bands of every row.

    A text without words has an empty set and no key.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = CirculantMinHash(BANDS, ROWS)
        for batch in batches:
            sets = shingle_sets(batch["text"], words)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_key": pa.array(map(_set_key, sets), pa.binary()),
                "bands": pa.array([hashes.band_keys(s) if len(s) else None for s in sets],
                                  pa.list_(pa.int64()))})
    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def leader_pairs(classes: DataFrame, leaders: int = 4) -> DataFrame:
    """Pairs (a, b) of each bucket's leaders with its members, from doc_id and bands of each class."""
    members = classes.select(F.col("doc_id").alias("b"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = members.join(shared, "band")
    company = met.groupBy("b").agg(F.sum("size").alias("company"))
    ranked = met.join(company, "b").withColumn("rank", F.row_number().over(
        Window.partitionBy("band").orderBy(F.desc("company"), "b")))
    chosen = ranked.where(F.col("rank") <= leaders).select("band", F.col("b").alias("a"))
    return met.join(chosen, "band").where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def full_sets(docs: DataFrame, wanted: DataFrame, words: int, path: str) -> DataFrame:
    """doc_id, set_key and elements (the whole shingle set) of the wanted doc_ids, stored at ``path``.

    A repeated row gives one set, so that it is compared once.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view("int64") for s in shingle_sets(batch["text"], words)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "set_key": pa.array(map(_set_key, found), pa.binary()),
                "elements": pa.array(found, pa.list_(pa.int64()))})
    return stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").distinct()
                  .mapInArrow(sets, "doc_id long, set_key binary, elements array<long>"), path)


def unsettled(classes: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and label (component) of the classes in buckets that hold more than one component."""
    members = (classes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("doc_id", F.coalesce("label", "doc_id").alias("label"), F.explode("bands").alias("band")))
    mixed = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .where("low < high")
    return members.join(mixed, "band", "left_semi").select("doc_id", "label").distinct()


def crossing_pairs(sets: DataFrame, labels: DataFrame, percent: int, path: str) -> DataFrame:
    """Every pair (a, b) of different components that can still be linked, by an exact prefix filter.

    ``sets`` is the result of :func:`full_sets`, ``labels`` has doc_id and
    label.  With the elements of all sets in one order, rarest first, two
    linked sets share one of the first few, and enough elements follow it in
    both.  Edits of one text differ in rare elements, so few pairs pass.  These
    first elements, which three steps read, are stored at ``path``.
    """
    elements = sets.select("doc_id", "set_key", F.size("elements").alias("size"),
                           F.explode("elements").alias("element"))
    counts = elements.groupBy("element").agg(F.count(F.lit(1)).alias("found"))
    place = F.dense_rank().over(Window.partitionBy("doc_id", "set_key").orderBy("found", "element"))
    first = (elements.join(counts, "element").withColumn("place", place)
             .where((100 * (F.col("place") - 1) <= (100 - percent) * F.col("size")) & (F.col("found") > 1))
             .join(labels, "doc_id").select("element", "doc_id", "label", "size", "place"))
    first = stored(first, path)
    # Of two components that share an element, one is not its largest; only those outside meet all others.
    mixed = (first.groupBy("element", "label").agg(F.count(F.lit(1)).alias("members"))
             .groupBy("element").agg(F.max_by("label", F.struct("members", "label")).alias("largest"),
                                     F.count(F.lit(1)).alias("components"))
             .where("components > 1").select("element", "largest"))
    met = first.join(mixed, "element")
    outside = met.where("label != largest").select(
        "element", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "label", "size", "place")])
    common = 1 + F.least(F.expr("size - place"), F.expr("other_size - other_place"))
    return (met.join(outside, "element").where("label != other_label")
            .where((100 + percent) * common >= percent * F.expr("size + other_size"))
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
            .distinct())


def links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of at least ``percent`` per cent."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("right")), "b"))
    common = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"),
                         (F.size("left") + F.size("right")).alias("total"))
    return common.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))) \
        .select("a", "b").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    ``component_id`` is the smallest doc_id among all documents that links lead
    to; only that document is kept.  Texts without words are linked with
    nothing.  A row without doc_id is kept only if no row with an id is equal.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    rows = stored(signed(docs, words), f"{folder}/signed")
    classes = (rows.where("set_key is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))
    nodes = classes.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "bands")
    pairs = stored(leader_pairs(nodes), f"{folder}/pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = stored(links(full_sets(docs, compared, words, f"{folder}/compared"), pairs, percent),
                   f"{folder}/links")
    labels = smallest_reachable(found)
    apart = stored(unsettled(nodes, labels), f"{folder}/unsettled")
    sets = full_sets(docs, apart, words, f"{folder}/sets")
    rest = stored(crossing_pairs(sets, apart, percent, f"{folder}/first"), f"{folder}/crossing")
    more = stored(links(sets, rest, percent), f"{folder}/more-links")
    if not more.isEmpty():
        labels = smallest_reachable(found.union(more))
    reached = (classes.select("set_key", "first_id")
               .join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("set_key", F.coalesce("label", "first_id").alias("label")))
    component = F.coalesce("label", "doc_id")
    return rows.drop("bands").join(reached, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose three-word shingles agree to 85 per cent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, words=3)
