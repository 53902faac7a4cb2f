"""Toxicity of texts, judged alike whichever group a sentence mentions.

A logistic model over word presence is trained on labelled texts.  For every
training text that names a group of people, sentences are also read with that
term swapped for another one; the squared change of the score between the two
readings is a penalty in training.  A group's name therefore cannot carry the
verdict, and neutral mentions of groups that happen to be insulted often in
the training data are not taken for insults.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shared import fit_logistic, fold_of, labelled_texts, letter_words, map_texts

#: Neutral names of groups of people; any of them may stand for any other.
IDENTITY_TERMS = (
    "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
    "immigrants", "refugees", "gays", "lesbians", "asians", "africans", "europeans", "americans",
    "frauen", "muslime", "christen", "juden", "einwanderer",
    "femmes", "hommes", "musulmans", "juifs", "immigrés",
    "mujeres", "hombres", "musulmanes", "judíos", "inmigrantes",
)
_SENTENCE = re.compile(r"[.!?\n]+")


@dataclass
class ToxicityModel:
    """Weights of at most ``features`` words and the offset."""
    weights: dict[bytes, float]
    offset: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & set(letter_words(text))
        total = self.offset + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def swapped(text: str, terms: tuple[str, ...] = IDENTITY_TERMS) -> list[tuple[set, set]]:
    """The words of each sentence naming a group, before and after another group takes its place.

    The replacement is chosen by the sentence's checksum, so that all terms get
    their turn and every run makes the same pairs.
    """
    names = [t.encode() for t in terms]
    known = set(names)
    pairs = []
    for sentence in _SENTENCE.split(text):
        words = set(letter_words(sentence))
        for name in sorted(words & known):
            others = [n for n in names if n != name]
            other = others[zlib.crc32(sentence.encode()) % len(others)]
            pairs.append((words, words - {name} | {other}))
    return pairs


def fit(texts: list[str], marks: list[int], terms: tuple[str, ...] = IDENTITY_TERMS,
        features: int = 500, pair_weight: float = 20.0) -> ToxicityModel:
    """Train on labelled texts (1: toxic).  Without both classes every score is 0.5."""
    if len(set(marks)) < 2:
        return ToxicityModel({}, 0.0)
    y = np.array(marks, float)
    sets = [set(letter_words(t)) for t in texts]
    seen: dict[bytes, list[int]] = {}
    for words, mark in zip(sets, marks):
        for w in words:
            seen.setdefault(w, [0, 0])[mark] += 1
    per_class = np.array([(y == 0).sum(), (y == 1).sum()], float)

    def strength(item: tuple[bytes, list[int]]) -> float:
        share = (np.array(item[1]) + 0.5) / (per_class + 1)
        return abs(share[1] - share[0]) / np.sqrt((share * (1 - share) / per_class).sum())
    ranked = sorted(((w, c) for w, c in seen.items() if sum(c) >= 3),
                    key=lambda item: (-strength(item), item[0]))
    pairs = [p for t in texts for p in swapped(t, terms)]
    named = {t.encode() for t in terms} if pairs else set()
    vocabulary = sorted({w for w, _ in ranked[:features]} | named)
    column = {w: i for i, w in enumerate(vocabulary)}

    def matrix(rows: list[set]) -> np.ndarray:
        out = np.zeros((len(rows), len(column)))
        for i, words in enumerate(rows):
            out[i, [column[w] for w in words if w in column]] = 1
        return out
    change = matrix([a for a, _ in pairs]) - matrix([b for _, b in pairs]) if pairs else None
    weights, offset = fit_logistic(matrix(sets), y, l2=1e-5, pairs=change,
                                   pair_weight=pair_weight, steps=2000)
    return ToxicityModel({w: float(weights[i]) for w, i in column.items()}, offset)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted for every row; a null text is judged as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> dict[str, object]:
        values = np.array([shared.value.score(t) for t in batch["text"].to_pylist()])
        return {"doc_id": batch["doc_id"], "score": values,
                "predicted": (values >= 0.5).astype(np.int32)}
    return map_texts(docs, ["doc_id", "text"], "doc_id long, score double, predicted int", scored)


def document_toxicity(spark: SparkSession, tables_dir: str, per_class: int = 2000) -> DataFrame:
    """Score every document's toxicity, learning from at most ``per_class`` labelled texts a class.

    Fold 0 is never learnt from.
    """
    docs = read_table(spark, tables_dir, "documents")
    texts, marks = labelled_texts(docs, read_table(spark, tables_dir, "labels"), "toxic", per_class)
    return toxicity_scores(docs, fit(texts, marks)).select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        "score", "predicted")
