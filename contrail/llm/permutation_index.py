"""Nearest neighbours through a permutation index.

Some vectors, chosen far apart from each other, serve as pivots.  Every vector is represented by its
nearest pivots in order of distance: near vectors see the pivots in nearly the
same order.  Each pivot's inverted file holds the place it takes in the order of
every vector.  A search adds up, file by file, how far each pivot's place is
from its place for the query (the footrule distance), and compares the vectors
that this ranks first with the query itself.

The index is stored in slices that each hold the files of some thousand
vectors, so that no pivot's file has to fit in one task, however many vectors
are near it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .shared import stored

#: Pivots, how many of them represent a vector, and the vectors they are chosen from.
PIVOTS, NEAREST, SAMPLE = 128, 96, 2048
#: The share of a slice, and the least number of its vectors, that are compared with a query.
RERANKED, LEAST_RERANKED = 0.125, 200
#: Vectors in a slice of the index, and queries searched for in one pass over it.
SLICE, QUERY_BLOCK = 4096, 16_384


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared.

    Null and zero vectors, those with null or non-finite components, rows
    without id and vectors not of the most frequent length are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (length.length if length else 0))


def far_apart(sample: np.ndarray) -> np.ndarray:
    """At most PIVOTS different vectors of the sample, each the farthest from those before it."""
    chosen, apart = [], np.full(len(sample), np.inf)
    while len(chosen) < PIVOTS and len(sample) and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot (row) in the order of each vector (column); as many as are kept, if later."""
    kept = min(NEAREST, len(pivots))
    apart = (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    order = np.argsort(apart, axis=1, kind="stable")[:, :kept]
    out = np.full((len(vectors), len(pivots)), kept, np.uint8)
    np.put_along_axis(out, order, np.arange(kept, dtype=np.uint8)[None], axis=1)
    return np.ascontiguousarray(out.T)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def build(vectors: DataFrame, path: str) -> tuple[DataFrame, np.ndarray]:
    """The index of all ``vectors`` (rows of packed ids, vectors and inverted files), and its pivots."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    pivots = far_apart(np.array([r.embedding for r in sample]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                matrix = _matrix(part["embedding"])
                ids = part["vec_id"].cast(pa.int64()).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "ids": [ids.tobytes()], "vectors": [matrix.astype(np.float64).tobytes()],
                    "files": [places(matrix, pivots).tobytes()]})
    index = vectors.mapInArrow(run, "ids binary, vectors binary, files binary")
    return stored(index, path), pivots


def footrule(files: np.ndarray, places_of_queries: np.ndarray) -> np.ndarray:
    """Summed differences of the pivots' places, for each query (row) and vector (column)."""
    total = np.zeros((places_of_queries.shape[1], files.shape[1]), np.uint16)
    for file, place in zip(files, places_of_queries):
        total += np.maximum(file[None], place[:, None]) - np.minimum(file[None], place[:, None])
    return total


def search(index: DataFrame, pivots: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           count: int) -> DataFrame:
    """query_id, vec_id and score of the nearest vectors that each part of the index holds."""
    shared = index.sparkSession.sparkContext.broadcast((pivots, query_ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, query_ids, queries = shared.value
        wanted = places(queries, pivots)
        best_ids = np.full((len(queries), count), -1)
        best = np.full((len(queries), count), np.inf)
        for batch in batches:
            for packed in zip(*[batch[c].to_pylist() for c in ("ids", "vectors", "files")]):
                ids = np.frombuffer(packed[0], np.int64)
                vectors = np.frombuffer(packed[1]).reshape(len(ids), -1)
                files = np.frombuffer(packed[2], np.uint8).reshape(len(pivots), -1)
                taken = min(len(ids), max(LEAST_RERANKED, math.ceil(RERANKED * len(ids))))
                for at in range(0, len(queries), 256):
                    some = slice(at, at + 256)
                    rule = footrule(files, wanted[:, some])
                    last = np.partition(rule, taken - 1, axis=1)[:, taken - 1]
                    for i, row in enumerate(rule, at):
                        near = np.flatnonzero(row <= last[i - at])    # with all that tie with the last
                        apart = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(1))
                        apart[ids[near] == query_ids[i]] = np.inf
                        all_ids, scores = np.append(best_ids[i], ids[near]), np.append(best[i], apart)
                        order = np.lexsort((all_ids, scores))[:count]
                        best_ids[i], best[i] = all_ids[order], scores[order]
        found = np.isfinite(best)
        yield pa.RecordBatch.from_pydict({
            "query_id": np.repeat(query_ids, found.sum(1)), "vec_id": best_ids[found], "score": best[found]})
    return index.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the nearest vectors found for each query.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; a query is
    not its own neighbour.  Ties go to the smaller vec_id.  See :func:`usable`
    for the vectors that take no part.  Of rows that share a vec_id, the
    smallest vector counts.
    """
    folder = new_work_dir(vectors.sparkSession, "neighbours")
    rows = stored(usable(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), f"{folder}/vectors")
    index, pivots = build(rows, f"{folder}/index")
    queries = rows.where(is_query)
    blocks = math.ceil(queries.count() / QUERY_BLOCK)
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            near = search(index, pivots, part["vec_id"].to_numpy(),
                          _matrix(part["embedding"].combine_chunks()).astype(np.float64), count)
            found = near if found is None else found.unionByName(near)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of the embeddings table."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
