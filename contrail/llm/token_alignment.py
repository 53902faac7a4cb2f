"""Which tokens of two vocabularies cover the same bytes, and how often across the corpus.

Both tokenisers spell out the same text, so their tokens end at byte offsets of
one string.  A dictionary from offset to token number for either side, and the
common keys of the two, cut a text into groups.  Within a group, tokens are
linked where their bytes overlap.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .shared import stored

#: File names within a folder of tokenisers.
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts go to the tokenisers in lots of about this many bytes.
LOT = 2_000_000
SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
#: Distinct stretches of text that a worker remembers (some 300 bytes each) before it starts afresh.
REMEMBERED = 500_000
#: So many id pairs (24 bytes each) are sent to all tasks; beyond, links and counts are shuffled.
BROADCAST_PAIRS = 3_000_000

ROW = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
       "pairs array<long>, times array<long>")


class ByteTokens:
    """A byte-level vocabulary (a tokenizers file whose ids follow the order of its merges)."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        ids = [model["vocab"][m.replace(" ", "")] for m in merged]
        if ids != sorted(ids):
            raise ValueError("the ids of this vocabulary do not follow its merges")
        wanted = byte.keys() | {m.replace(" ", "") for m in merged}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token in wanted}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spelt = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.spelt[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A sentencepiece vocabulary; it puts a blank before each text itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelt = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before each offset at which tokens of both end."""
    number = dict(zip(a.tolist(), range(1, len(a) + 1)))
    met = np.fromiter(map(number.get, b.tolist(), repeat(0)), np.int64, len(b))
    both = np.flatnonzero(met)
    return met[both], both + 1


def linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens of each overlapping pair.

    Between two neighbouring ends, of whichever side, lies the overlap of exactly one pair.
    """
    ends_a, ends_b = np.zeros((2, a[-1] + 1), bool)
    ends_a[a], ends_b[b] = True, True
    ends = np.flatnonzero(ends_a | ends_b)
    of_a, of_b = ends_a[ends], ends_b[ends]
    return np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b


class Aligner:
    """Aligns texts stretch by stretch; made once in each task.

    At a single blank between two other characters, tokens of both sides end.
    What lies between such blanks recurs, so each distinct stretch is aligned
    once and remembered.
    """

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        self.sides = ByteTokens(byte_definition), PieceTokens(piece_model)
        self.sizes = [np.array([len(s) for s in side.spelt]) for side in self.sides]
        pieces = (self.sides[1].model.id_to_piece(i) for i in range(len(self.sizes[1])))
        self.splits = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.words = [f"{i}{mark}" for side, last in zip(self.sides, "|;")
                      for i in range(len(side.spelt)) for mark in (",", last)]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        #: Of each stretch: tokens of either side, groups, links, and whether it was changed.
        self.counts = np.zeros((0, 5), np.int64)
        self.pairs, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, stretches: list[str]) -> None:
        coded = [side.encode(stretches) for side in self.sides]
        # The byte vocabulary spells back every text; the other may have changed it.
        spelt = self.sides[1].spelt
        same = [b"".join([spelt[i] for i in ids]) == f" {text}".encode() for text, ids in zip(stretches, coded[1])]
        changed = [text for text, kept in zip(stretches, same) if not kept]
        stretches = [text for text, kept in zip(stretches, same) if kept]
        stops, ids = [], []
        for lists in coded:
            lists = [found for found, kept in zip(lists, same) if kept]
            stops.append(np.cumsum([len(found) for found in lists], dtype=np.int64))
            ids.append(np.fromiter(chain.from_iterable(lists), np.int64))
        if stretches:      # one after another they make one text; at each stop tokens of both end
            a, b = (np.cumsum(size[i]) for size, i in zip(self.sizes, ids))
            cuts = common_ends(a, b)
            of_a, of_b = linked(a, b)
            ends = [*stops, np.searchsorted(cuts[0], stops[0], "right"), np.searchsorted(of_a, stops[0])]
            self.counts = np.concatenate([self.counts, np.column_stack(
                [*[np.diff(e, prepend=0) for e in ends], np.zeros(len(stretches), np.int64)])])
            self.starts = np.append(self.starts, self.starts[-1] + ends[3])
            self.pairs = np.concatenate([self.pairs, (ids[0][of_a] << 32) | ids[1][of_b]])
            words = self._groups(ids, cuts)
            stop = (stops[0] + stops[1]).tolist()
            self.groups += ["".join(words[i:j])[:-1] for i, j in zip([0, *stop], stop)]
        self.groups += [""] * len(changed)
        self.counts = np.concatenate([self.counts, np.tile([0, 0, 0, 0, 1], (len(changed), 1))])
        self.starts = np.append(self.starts, np.full(len(changed), self.starts[-1]))
        self.number.update(zip(stretches + changed, range(len(self.number), len(self.groups))))

    def _groups(self, ids: list[np.ndarray], cuts: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """The ids, each with the mark that follows it in ``a1,a2|b1;a3|b2,b3;``."""
        sizes_a, sizes_b = (np.diff(cut, prepend=0) for cut in cuts)
        words = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        place_a = np.arange(len(ids[0])) + np.repeat(cuts[1] - sizes_b, sizes_a)
        place_b = np.arange(len(ids[1])) + np.repeat(cuts[0], sizes_b)
        words[place_a], words[place_b] = 2 * ids[0], 2 * (ids[1] + len(self.sizes[0]))
        words[place_a[cuts[0] - 1]] += 1
        words[place_b[cuts[1] - 1]] += 1
        return list(map(self.words.__getitem__, words.tolist()))

    def rows(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: the counts, the groups' hash, its distinct id pairs and how often each is linked."""
        parts = [(SINGLE_BLANK.split(t) if self.splits else [t]) if t else [] for t in texts]
        new = set().union(*parts).difference(self.number)
        if len(self.number) + len(new) > REMEMBERED:
            self._forget()
            new = set().union(*parts)
        self._learn(sorted(new))
        for part in parts:
            each = np.fromiter(map(self.number.__getitem__, part), np.int64, len(part))
            *counts, changed = self.counts[each].sum(axis=0).tolist()
            if changed or not part:
                yield 0, 0, 0, 0, "", [], []
                continue
            sizes = self.starts[each + 1] - self.starts[each]
            place = np.repeat(self.starts[each] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            groups = ";".join(map(self.groups.__getitem__, each.tolist()))
            yield (*counts, hashlib.sha256(groups.encode()).hexdigest(),
                   *np.unique(self.pairs[place], return_counts=True))


def _lots(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = start = 0
    for i, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
        size += length or 0
        if size >= LOT:
            yield batch.slice(start, i + 1 - start)
            size, start = 0, i + 1
    if start < batch.num_rows:
        yield batch.slice(start)


def aligned(docs: DataFrame, byte_definition: str, piece_model: bytes) -> DataFrame:
    """One row for every row of ``docs``: doc_id, counts, the groups' hash, id pairs and their times.

    A pair holds the first vocabulary's id in its upper 32 bits.  Null and empty
    texts, and those that a vocabulary does not spell back exactly, have no tokens.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_definition, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        names = [c.split()[0] for c in ROW.split(", ")]
        types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            for lot in _lots(batch):
                columns = zip(*aligner.rows(lot["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [lot["doc_id"].cast(pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types[1:]))], names)
    return docs.select("doc_id", "text").mapInArrow(run, ROW)


def alignment(docs: DataFrame, byte_definition: str, piece_model: bytes) -> DataFrame:
    """Every row of ``docs`` with its groups and links, and how common its links are in all ``docs``.

    A pair's count is the number of rows that hold it linked.  ``n_best`` are the
    links with the highest count that their first id has with any other id,
    ``count_sum`` adds up the counts of all links.
    """
    folder = new_work_dir(docs.sparkSession, "alignment")
    rows = stored(aligned(docs, byte_definition, piece_model)
                  .withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("found")),
                    f"{folder}/counts")
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("first")).agg(F.max("found").alias("highest"))
    judged = (counts.join(highest, first == F.col("first"))
              .select("pair", "found", (F.col("found") == F.col("highest")).cast("long").alias("best")))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")) \
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    if counts.count() <= BROADCAST_PAIRS:
        judged = F.broadcast(judged)
    sums = links.join(judged, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"),
        F.sum(F.col("times") * F.col("found")).alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level and the sentencepiece file in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as definition, \
            open(os.path.join(folder, PIECE_VOCABULARY), "rb") as model:
        return definition.read(), model.read()


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the two vocabularies on every text of the documents table."""
    return alignment(read_table(spark, tables_dir, "documents"), *vocabularies())
