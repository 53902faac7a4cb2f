"""Remove long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes is filed under its anchor, the smallest hash
of its 32-byte substrings, so equal strings have equal anchors wherever they
stand.  Neighbouring strings with one anchor form a block.  A block that occurs
twice is repeated as a whole and an anchor that occurs once repeats nothing;
both are settled by counting.  So is a block that differs from all others of its
anchor close to it.  The remaining blocks go, anchor by anchor, into run-length
indexes of bounded size, which find exactly the parts that also stand in another
block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .run_length_index import RunLengthIndex
from .shared import stored
from .shingles import mixed

#: Bytes of a string that may occur only once.
LENGTH = 200
_GRAM = 32
#: Strings in one block at most; keeps blocks shorter than the index can tell apart.
_BLOCK = 256
#: Text in one index, and blocks of one anchor that an index takes; the strings of
#: more frequent anchors are counted one by one instead.
INDEX_BYTES = 1_500_000
ANCHOR_BLOCKS = 12_000
#: Bytes of a string beside its anchor, and the steps in which they are dealt to its two sides.
_BESIDE, _STEP = LENGTH - _GRAM, 21


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    out, done = values, 1
    while 2 * done <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    count = len(values) - width + 1
    return pick(out[:count], out[width - done:width - done + count])


def anchored(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of a text of at least ``LENGTH`` bytes.

    Returns each block's first string, last string (exclusive), anchor, whether
    the anchor's substring occurs twice in it, and where that substring starts.
    """
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    count = len(data) - _GRAM + 1
    grams = np.zeros(count, np.uint64)
    for k in range(0, _GRAM, 8):
        part = words[k:k + count]
        grams = (grams ^ part ^ (part >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
        grams ^= grams >> np.uint64(32)
    width = LENGTH - _GRAM + 1
    least = _sliding(grams, width, np.minimum)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.concatenate([[0], change])
    stops = np.concatenate([change, [len(least)]])
    # Where a substring is the smallest of some string: its hash is the largest minimum around it.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
    # Blocks follow each other like their substrings; equal neighbours are one that occurs twice.
    new = np.flatnonzero(np.concatenate([[True], grams[chosen][1:] != grams[chosen][:-1]]))
    places, inner = chosen[new], np.diff(np.append(new, len(chosen))) > 1
    if (stops - starts).max() > _BLOCK:
        pieces = -(-(stops - starts) // _BLOCK)
        row = np.repeat(np.arange(len(starts)), pieces)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        cut = starts[row] + turn * _BLOCK
        stops, starts, inner, places = np.minimum(cut + _BLOCK, stops[row]), cut, inner[row], places[row]
    return starts, stops, mixed(least[starts]).view(np.int64), inner, places


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["text_key", "start", "stop", "anchor", "inner", "place", "block"]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        for key, text in zip(batch["text_key"].to_pylist(), batch["text"].to_pylist()):
            data = text.encode()
            starts, stops, anchors, inner, places = anchored(data)
            hashes = [xxhash.xxh3_64_intdigest(data[a:b + LENGTH - 1])
                      for a, b in zip(starts.tolist(), stops.tolist())]
            for column, values in zip(columns, (np.full(len(starts), key), starts, stops, anchors,
                                                inner, places - starts, np.array(hashes, np.uint64).view(np.int64))):
                column.append(values)
        if columns[0]:
            kinds = (np.int64, np.int32, np.int32, np.int64, bool, np.int32, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(k)) for c, k in zip(columns, kinds)], names)


def _texts_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, wanted in zip(batch["text"].to_pylist(), batch["wanted"].to_pylist()):
            data = text.encode()
            rows += [(w["anchor"], w["block"], w["hot"], w["place"], data[w["start"]:w["stop"] + LENGTH - 1])
                     for w in wanted]
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         ["anchor", "block", "hot", "place", "bytes"])


def _may_share(rows: dict[tuple[int, int], tuple[int | None, bytes]]) -> list[tuple[int, int]]:
    """The blocks that can have a string in common with another one of their anchor.

    Such a string holds the anchor's substring and ``_BESIDE`` more bytes, some
    before it and some after it.  Counted in whole steps, all but one of them
    then agree in both blocks for one way of dealing them to the two sides.
    Blocks without a place, whose anchor may occur twice in them, always stay.
    """
    seen: dict[tuple[int, int, bytes], tuple[int, int]] = {}
    kept = set()
    for key, (place, data) in rows.items():
        if place is None:
            kept.add(key)
            continue
        for before in range(0, _BESIDE, _STEP):
            start, stop = place - before, place - before + LENGTH - _STEP
            if start >= 0 and stop <= len(data):
                other = seen.setdefault((key[0], before, data[start:stop]), key)
                if other != key:
                    kept.update((key, other))
    return [key for key in rows if key in kept]


def _indexed(table: pa.Table) -> pa.Table:
    """Repeated spans of one index's blocks; a block that was sent twice counts once."""
    rows = {(a, b): (place, data) for a, b, place, data in
            zip(*(table[n].to_pylist() for n in ("anchor", "block", "place", "bytes")))}
    shared = _may_share(rows)
    spans_of = RunLengthIndex([rows[key][1] for key in shared]).repeats(LENGTH) if shared else []
    found = [(*key, *span) for key, spans in zip(shared, spans_of) for span in spans]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    columns = list(zip(*found)) or [()] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "block", "from", "to"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the blocks by its 128-bit hash."""
    for batch in batches:
        for anchor, block, data in zip(*(batch[n].to_pylist() for n in ("anchor", "block", "bytes"))):
            count = len(data) - LENGTH + 1
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.array([anchor] * count, pa.int64()),
                "block": pa.array([block] * count, pa.int64()),
                "from": pa.array(range(count), pa.int32()),
                "string": [xxhash.xxh3_128_digest(data[i:i + LENGTH]) for i in range(count)]})


def repeated_spans(docs: DataFrame, anchor_blocks: int = ANCHOR_BLOCKS,
                   index_bytes: int = INDEX_BYTES) -> DataFrame:
    """text_key (xxhash64 of a text) and spans, the repeated [from, to) bytes; may overlap."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeated-passages")
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).where(F.octet_length("text") >= LENGTH)
    blocks = stored(texts.mapInArrow(
        _blocks, "text_key long, start int, stop int, anchor long, inner boolean, place int, block long"),
        f"{folder}/blocks")
    distinct = stored(blocks.groupBy("anchor", "block").agg(
        F.count(F.lit(1)).alias("uses"), F.max("inner").alias("inner"),
        F.min(F.struct("text_key", "start", "stop", "place")).alias("first")), f"{folder}/distinct")
    # An index is needed where an anchor has different blocks, or one that may repeat itself.
    # If each of them occurs twice there is nothing left to find.
    anchors = stored(distinct.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner"), F.min("uses").alias("fewest"))
        .where("(n > 1 or inner) and fewest = 1")
        .select("anchor", (F.col("n") > anchor_blocks).alias("hot"), F.col("inner").alias("twice")),
        f"{folder}/anchors")
    wanted = stored(distinct.join(anchors, "anchor").select(
        "first.text_key", F.struct("anchor", "block", "hot", "first.start", "first.stop",
                                   F.when(~F.col("twice"), F.col("first.place")).alias("place")).alias("w"))
        .groupBy("text_key").agg(F.collect_list("w").alias("wanted")), f"{folder}/wanted")
    sent = stored(texts.join(wanted, "text_key").select("text", "wanted").mapInArrow(
        _texts_of_blocks, "anchor long, block long, hot boolean, place int, bytes binary"), f"{folder}/texts")
    size = sent.where("not hot").agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(1 + size // index_bytes))
    found = (sent.where("not hot").withColumn("shard", shard).groupBy("shard")
             .applyInArrow(_indexed, "anchor long, block long, `from` int, `to` int"))
    strings = (sent.where("hot").dropDuplicates(["anchor", "block"])
               .mapInArrow(_strings, "anchor long, block long, `from` int, string binary"))
    often = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = strings.join(often, "string").select(
        "anchor", "block", "from", (F.col("from") + LENGTH).alias("to"))
    whole = distinct.where("uses > 1").select(
        "anchor", "block", F.lit(0).alias("from"), (F.col("first.stop") - F.col("first.start")
                                                    + LENGTH - 1).alias("to"))
    parts = stored(found.union(counted).union(whole), f"{folder}/parts")
    return stored(blocks.join(parts, ["anchor", "block"])
                  .select("text_key", (F.col("start") + F.col("from")).alias("from"),
                          (F.col("start") + F.col("to")).alias("to")).distinct()
                  .groupBy("text_key").agg(F.collect_list(F.struct("from", "to")).alias("spans")),
                  f"{folder}/spans")


def kept_bytes(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What is left of ``data`` without ``spans``, and the number of removed runs."""
    parts, at, runs, last = [], 0, 0, -1
    for start, stop in sorted((s["from"], s["to"]) for s in spans or ()):
        if start > last:
            runs += 1
            parts.append(data[at:start])
        last = max(last, stop)
        at = last
    return b"".join([*parts, data[at:]]), runs


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` and, last, the column of repeated spans of each text (null: none)."""
    names = [f"`{n}`" for n in docs.columns]
    spans = repeated_spans(docs).toDF("__text_key", "__spans")
    return (docs.withColumn("__text_key", F.xxhash64("text")).join(spans, "__text_key", "left")
            .select(*names, "__spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out of the texts.

    Characters that a cut splits are dropped.  All columns stay; ``n_chars``,
    where there is one, follows the text.
    """
    names = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept_bytes(t.encode(), s)[0].decode(errors="ignore") if s else t
                     for t, s in zip(batch["text"].to_pylist(), batch["__spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names], names)
    cleaned = with_spans(docs).mapInArrow(clean, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in names else cleaned


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
            for text, spans in zip(batch["text"].to_pylist(), batch["__spans"].to_pylist()):
                data = (text or "").encode()
                left, runs = kept_bytes(data, spans)
                for column, value in zip(rows.values(), (len(data), len(data) - len(left), runs,
                                                         hashlib.sha256(left).hexdigest())):
                    column.append(value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **rows})
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_spans(docs).mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
