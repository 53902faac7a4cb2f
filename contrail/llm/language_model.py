"""Log-probabilities of texts under a word n-gram model of the corpus itself.

The model is a weighted backoff automaton.  Its states are the n-grams seen in
training that are shorter than the model's order.  A longer n-gram is an arc from
the state of its first words, weighted with its smoothed log-probability.  Where
a state has no arc for the next word, its failure arc leads, at a price, to the
state without the first word.  A text is scored in one traversal from left to
right that carries the state.

Counts cover the whole corpus and are never gathered in one place.  Texts are
kept in chunks of bounded size.  Each chunk sends its distinct n-grams to the
range of hashes they belong to, as packed arrays, and gets back their counts,
which are all that its part of the automaton needs.  No message is empty, so
there are never more of them than distinct n-grams in the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .shared import fold_of, stored
from .shingles import mixed, word_hashes

#: Words in one chunk, about; a longer text is a chunk of its own.
CHUNK_WORDS = 2_000_000
#: Words in the longest n-grams.
ORDER = 3
#: Weight of the next shorter history's model, in observations.
PRIOR = 20.0
#: Tokens whose arcs are looked up together.
BLOCK = 100_000
#: Stands for the end of a text, and so for what precedes the next one.
_END = np.uint64(0x5BD1E9955BD1E995)
#: Keys of longer n-grams keep 56 bits; of 10^11 different ones, about one in a million shares its key.
_KEY_BITS = ~np.uint64(0xFF)
#: Weight of an arc that does not exist.
_NO_ARC = 1.0

_CHUNK = ("chunk long, doc_ids array<long>, trained array<boolean>, ends binary, "
          "codes binary, words binary")


def chunks(docs: DataFrame) -> DataFrame:
    """Tokenised texts of many rows in one: columns doc_id, text and trained (learn from it)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        size = 0

        def row() -> pa.RecordBatch:
            tokens = np.concatenate([h[2] for h in held])
            words, codes = np.unique(tokens, return_inverse=True)
            ends = np.cumsum(np.concatenate([h[3] for h in held]))
            return pa.RecordBatch.from_pydict({
                "chunk": [number], "doc_ids": [sum((h[0] for h in held), [])],
                "trained": [sum((h[1] for h in held), [])], "ends": [ends.astype(np.int64).tobytes()],
                "codes": [_packed(codes.astype(np.int32))], "words": [_packed(words)]})
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                each, offsets = word_hashes(part["text"])
                held.append((part["doc_id"].to_pylist(), part["trained"].to_pylist(),
                             np.insert(each, offsets[1:], _END), np.diff(offsets) + 1))
                size += len(each)
                if size >= CHUNK_WORDS:
                    yield row()
                    held, size, number = [], 0, number + 1
        if held:
            yield row()
    return docs.select("doc_id", "trained", "text").mapInArrow(pack, _CHUNK)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: sorted or small numbers compress well."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Chunk:
    """Tokens of a chunk, and the place of each in its text."""

    def __init__(self, row: dict) -> None:
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.codes = _unpacked(row["codes"], np.int32)
        self.words = _unpacked(row["words"], np.uint64)
        self.place = np.arange(len(self.codes)) - np.repeat(self.starts, self.ends - self.starts)

    def n_grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``order`` words: sorted keys of the distinct n-grams, and which of them ends at each token.

        What precedes a text is one end.  Where an n-gram would reach back further, its key is 0.
        """
        yield self.words, self.codes
        tokens = self.words[self.codes]
        chain = tokens
        for n in range(2, order + 1):
            chain = mixed(np.concatenate([[_END], chain[:-1]]) * np.uint64(3)) + tokens
            yield np.unique(np.where(self.place >= n - 2, mixed(chain) & _KEY_BITS, np.uint64(0)),
                            return_inverse=True)


def _bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes begins in sorted ``keys``, and the end."""
    first = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    return np.append(np.searchsorted(keys, first), len(keys))


def _requests(order: int, ranges: int):
    """Each chunk's distinct n-grams and how often its trained texts hold them, by range of hashes."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row)
                trained = np.repeat(np.array(row["trained"], float), chunk.ends - chunk.starts)
                for n, (keys, which) in enumerate(chunk.n_grams(order), 1):
                    counts = np.bincount(which, trained, len(keys)).astype(np.uint32)
                    counts[keys == 0] = 0
                    bounds = _bounds(keys, ranges)
                    parts = np.flatnonzero(np.diff(bounds))
                    spans = [slice(bounds[p], bounds[p + 1]) for p in parts]
                    yield pa.RecordBatch.from_pydict({
                        "chunk": [row["chunk"]] * len(parts), "n": pa.array([n] * len(parts), pa.int32()),
                        "part": pa.array(parts, pa.int32()), "keys": [_packed(keys[s]) for s in spans],
                        "counts": [_packed(counts[s]) for s in spans]})
    return send


def _answers(table: pa.Table) -> pa.Table:
    """Corpus counts for one range of hashes, in the order in which each chunk asked."""
    keys = [_unpacked(k, np.uint64) for k in table["keys"].to_pylist()]
    counts = np.concatenate([_unpacked(c, np.uint32) for c in table["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, len(distinct)).astype(np.uint32)
    ends = np.cumsum([len(k) for k in keys])
    first = [1] + [0] * (len(keys) - 1)
    return pa.table({
        "chunk": table["chunk"], "n": table["n"], "part": table["part"],
        "counts": [_packed(a) for a in np.split(total[place], ends[:-1])],
        "tokens": pa.array([int(total.sum(dtype=np.int64)) * f for f in first], pa.int64()),
        "types": pa.array([int((total > 0).sum()) * f for f in first], pa.int64())})


class BackoffAutomaton:
    """The part of the model that one chunk can reach.

    ``counts`` holds, for 1, 2, ... words, how often the n-gram that ends at
    each token was seen.  So a state and the next token name an arc.
    """

    def __init__(self, counts: list[np.ndarray], place: np.ndarray, tokens: int, types: int) -> None:
        self.counts, self.tokens, self.types = counts, tokens, types
        #: How often the state of 1, 2, ... words before each token was seen; the chunk's last token is an end.
        self.histories = [np.where(place >= n, np.roll(c, 1), 0) for n, c in enumerate(counts[:-1])]

    def arcs(self, block: slice) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """log10 weights of arcs for some tokens, and of failure arcs, from states of 0, 1, ... words.

        A state never seen has no arcs, and its failure arc is free.
        """
        chance = (self.counts[0][block] + 0.5) / (self.tokens + 0.5 * (self.types + 1))
        weights, failures = [np.log10(chance)], [np.zeros(len(chance))]
        for seen, history in zip(self.counts[1:], self.histories):
            seen, history = seen[block], history[block] + PRIOR
            chance = (seen + PRIOR * chance) / history
            weights.append(np.where(seen > 0, np.log10(chance), _NO_ARC))
            failures.append(np.log10(PRIOR / history))
        return weights, failures

    def traverse(self) -> np.ndarray:
        """log10 probability of each token, from left to right."""
        size = len(self.counts[0])
        longest = state = len(self.counts) - 1      # words that the state holds
        scores = np.empty(size)
        for start in range(0, size, BLOCK):
            block = slice(start, start + BLOCK)
            weights, failures = ([a.tolist() for a in kind] for kind in self.arcs(block))
            found = []
            for arc, failure in zip(zip(*weights), zip(*failures)):
                price = 0.0
                while arc[state] == _NO_ARC:
                    price += failure[state]
                    state -= 1
                found.append(price + arc[state])
                if state < longest:
                    state += 1
            scores[block] = found
        return scores


def scored(docs: DataFrame, order: int = ORDER, chunk_bytes: int = 12_000_000) -> DataFrame:
    """Score all rows with a model of those whose column ``trained`` is true.

    Columns: doc_id, n_tokens, n_known, train_tokens, base_score (single words
    alone), score (n-grams of up to ``order`` words).  The end of a text is a
    token; a null text is empty.
    """
    folder = new_work_dir(docs.sparkSession, "language-model")
    packed = stored(chunks(docs), f"{folder}/chunks")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = stored(packed.mapInArrow(
        _requests(order, 1 + size // chunk_bytes), "chunk long, n int, part int, keys binary, counts binary")
        .groupBy("n", "part").applyInArrow(_answers, "chunk long, n int, part int, counts binary, tokens long, "
                                                     "types long"), f"{folder}/counts")
    total = counts.where("n = 1").agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    tokens, types = total.tokens or 0, total.types or 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row)
                answers = sorted(row["answers"], key=lambda a: a["part"])
                seen = [np.concatenate([_unpacked(a["counts"], np.uint32) for a in answers if a["n"] == n])[which]
                        for n, (_, which) in enumerate(chunk.n_grams(order), 1)]
                model = BackoffAutomaton(seen, chunk.place, tokens, types)
                base = np.log10((seen[0] + 0.5) / (tokens + 0.5 * (types + 1)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": chunk.ends - chunk.starts,
                    "n_known": np.add.reduceat((seen[0] > 0).astype(np.int64), chunk.starts),
                    "train_tokens": np.full(len(chunk.starts), tokens),
                    "base_score": np.add.reduceat(base, chunk.starts),
                    "score": np.add.reduceat(model.traverse(), chunk.starts)})
    answers = counts.groupBy("chunk").agg(F.collect_list(F.struct("part", "n", "counts")).alias("answers"))
    return packed.drop("trained").join(answers, "chunk").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; those of fold 1 are never learnt from."""
    held_out = F.coalesce(fold_of(F.col("doc_id")) == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("trained"))
    return scored(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                               "train_tokens", "base_score", "score")
