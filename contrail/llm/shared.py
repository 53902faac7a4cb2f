"""Helpers that several text operators use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words stand between these characters: blank, tab, line feed, vertical tab,
#: form feed and carriage return.
BLANKS = r"\x20\x09-\x0D"

#: Spark's setting to delete an execution's shuffle files when it ends.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: A-Z become lower case; every other ASCII character but letters and digits becomes a blank.
LETTERS_ONLY = bytes(
    _LOWER[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def blank_words(text: str | None) -> list[bytes]:
    """Words between blanks, A-Z lower-cased, as UTF-8 bytes."""
    return text.encode().translate(_LOWER).split() if text else []


def letter_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode().translate(LETTERS_ONLY).split() if text else []


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str,
                   per_class: int) -> tuple[list[str], list[int]]:
    """Whole texts of at most ``per_class`` labelled documents of either class.

    Fold 0 is held out.  The sample is the rows whose hashed id comes first, so
    it is the same on every run.  Repeated label rows count once (the largest
    label), repeated documents give one text, and null ids, labels or texts are
    left out.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & (fold_of(F.col("doc_id")) != 0))
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
            .collect())
    rows.sort(key=lambda r: r.doc_id)
    return [r.text for r in rows], [r.label for r in rows]


def map_texts(docs: DataFrame, columns: list[str], schema: str,
              function: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``columns``; it returns the output columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(batch))
    return docs.select(*columns).mapInArrow(run, schema)


def stored(df: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """``df`` written to ``path`` as Parquet and read again.

    Only one phase's shuffle files stay on the executors' disks at a time:
    Spark deletes those of the write as soon as it ends, and those of earlier
    jobs once the driver's JVM has collected their plans, which is asked for here.
    """
    spark: SparkSession = df.sparkSession
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    del df
    spark._jvm.System.gc()
    return spark.read.parquet(path)


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float, pairs: np.ndarray | None = None,
                 pair_weight: float = 0.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Class-balanced logistic regression by accelerated gradient descent.

    Each row of ``pairs`` is the feature difference of two versions of one
    text; its squared score change is penalised with ``pair_weight``.
    """
    n, width = x.shape
    positive = max(y.mean(), 1e-9)
    weight = np.where(y == 1, 0.5 / positive, 0.5 / max(1 - positive, 1e-9)) / n
    a = np.hstack([x, np.ones((n, 1), x.dtype)])
    curvature = 0.25 * _largest(a * np.sqrt(weight)[:, None]) + l2
    if pairs is not None and len(pairs):
        curvature += pair_weight * _largest(pairs) / len(pairs)
    coef = np.zeros(width + 1)
    ahead = coef.copy()
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ ahead, -40, 40)))
        grad = a.T @ (weight * (p - y))
        grad[:-1] += l2 * ahead[:-1]
        if pairs is not None and len(pairs):
            grad[:-1] += pair_weight * (pairs.T @ (pairs @ ahead[:-1])) / len(pairs)
        new = ahead - grad / curvature
        ahead = new + step / (step + 3) * (new - coef)
        coef = new
    return coef[:-1], float(coef[-1])


def _largest(a: np.ndarray) -> float:
    """Largest eigenvalue of ``a' a``, by power iteration, a little overestimated."""
    v = np.random.default_rng(0).normal(size=a.shape[1])
    v /= np.linalg.norm(v)
    size = 0.0
    for _ in range(30):
        w = a.T @ (a @ v)
        size = float(np.linalg.norm(w))
        if not size:
            break
        v = w / size
    return 1.2 * size
