"""Text quality from how well two compression dictionaries fit a text.

One zstandard dictionary is trained on texts labelled good, one on texts
labelled bad.  A text that the good dictionary compresses further than the bad
one reads like the good texts.  The normalised difference of the compressed
sizes, overall and in the most one-sided segments, is calibrated into a score
between 0 and 1 on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shared import fit_logistic, fold_of, labelled_texts, map_texts

#: Bytes compressed at a time.  Long texts are judged by all of their segments.
SEGMENT = 2048
#: Scores from here on count as good.
ACCEPT = 0.3


@dataclass
class QualityModel:
    """Two dictionaries and the calibration; a few hundred KB at most."""
    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    offset: float

    def scorer(self):
        """A function from text to score; it holds compressors, so make it inside a task."""
        good, bad = _compressor(self.good), _compressor(self.bad)

        def score(text: str | None) -> float:
            x = (_differences(text, good, bad) - self.centre) / self.spread
            return float(1 / (1 + np.exp(-np.clip(x @ self.weights + self.offset, -40, 40))))
        return score


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, level=3, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:size] or b"empty text"


def _differences(text: str | None, good, bad) -> np.ndarray:
    data = (text or "").encode()
    total_good = total_bad = 0
    sides = []
    for start in range(0, max(1, len(data)), SEGMENT):
        piece = data[start:start + SEGMENT]
        g, b = len(good.compress(piece)), len(bad.compress(piece))
        total_good += g
        total_bad += b
        if start == 0 or len(piece) >= SEGMENT // 2:
            sides.append((b - g) / min(g, b))
    size = len(data) + 1
    return np.array([(total_bad - total_good) / min(total_good, total_bad),
                     np.log(total_good / size), np.log(total_bad / size), min(sides), max(sides)])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000,
          dictionary_bytes: int = 112_640) -> QualityModel:
    """Fit on at most ``per_class`` labelled texts of either class, held-out fold excluded.

    Half of them build the dictionaries, the other half the calibration.  With
    no usable label of one class every text scores 0.5.
    """
    texts, marks = labelled_texts(docs, labels, "quality", per_class)
    by_class = [[t.encode() for t, m in zip(texts, marks) if m == value] for value in (0, 1)]
    bad, good = (_dictionary(group[::2] or [b""], dictionary_bytes) for group in by_class)
    if min(map(len, by_class)) < 2:
        return QualityModel(good, bad, np.zeros(5), np.ones(5), np.zeros(5), 0.0)
    cg, cb = _compressor(good), _compressor(bad)
    rest = [(t, value) for value in (0, 1) for t in by_class[value][1::2]]
    x = np.array([_differences(t.decode(), cg, cb) for t, _ in rest])
    y = np.array([value for _, value in rest], float)
    centre, spread = x.mean(0), x.std(0) + 1e-9
    weights, offset = fit_logistic((x - centre) / spread, y, l2=1e-4, steps=3000)
    return QualityModel(good, bad, centre, spread, weights, offset)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted for every row; a null text is judged as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> dict[str, object]:
        score = shared.value.scorer()
        values = np.array([score(t) for t in batch["text"].to_pylist()])
        return {"doc_id": batch["doc_id"], "score": values,
                "predicted": (values >= ACCEPT).astype(np.int32)}
    return map_texts(docs, ["doc_id", "text"], "doc_id long, score double, predicted int", scored)


def accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``ACCEPT``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches):
        score = None
        for batch in batches:
            score = score or shared.value.scorer()
            keep = [score(t) >= ACCEPT for t in batch["text"].to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))
    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; fold 0 is never learnt from."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return quality_scores(docs, model).select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        "score", "predicted")
