"""Pack documents of any length into training sequences with hardly any padding.

Documents are cut into full windows; what is left of each is packed with
minimum bin slack.  Only the number of pieces of each length matters for the
plan, so it is made from a table of at most one row per length: the longest
piece left opens a sequence, and a bitset of reachable sums picks the set of
lengths that comes closest to filling it.  The choice is repeated as often as
the counts allow.  Pieces then find their places by their number among the
pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .shared import stored
from .token_ids import WordEncoder, vocabulary

#: Ids in one sequence.
CAPACITY = 2048

_PIECES = ("doc_id long, start long, length int, ids_crc32 long, doc_tokens long, "
           "part int, number long")


def fill(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length come closest to filling ``room``, and never exceed it.

    ``lengths`` are in descending order.  Bit s of a layer says whether some of
    the lengths so far sum to s; the layers are walked back for the counts.
    """
    limit = (1 << (room + 1)) - 1
    reach = 1
    layers: list[tuple[int, int, int]] = []
    for length in lengths:
        if length > room:
            continue
        left, step = min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            layers.append((length, take, reach))
            reach |= (reach << (length * take)) & limit
            left, step = left - take, step * 2
        if reach >> room & 1:
            break
    at = reach.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, take, before in reversed(layers):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    One row per length and kind of sequence: length, first (number of the first
    piece it places), last (exclusive), copies (pieces of the length in one
    sequence), sequence (the first one's id), offset (of the length's first
    piece in each sequence).
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        lengths = sorted(left, reverse=True)
        longest = lengths[0]
        left[longest] -= 1
        chosen = fill(lengths, left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            rows.append((length, used[length], used[length] + copies * times, copies, sequence, offset))
            offset += length * copies
            used[length] += copies * times
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def cut(docs: DataFrame, end_id: int, tokenizer: str | None = None,
        capacity: int = CAPACITY) -> DataFrame:
    """Cut each text's ids, followed by ``end_id``, into windows and a rest.

    One row per piece.  ``number`` counts the pieces of the same length in the
    same task's output, ``part``; store the result before using these two.  A
    null text gives one piece, the end id.
    """
    definition = vocabulary(docs.sparkSession, tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in batches:
            ids, bounds = encoder.encode(batch["text"])
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1], bounds[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start:start + capacity]
                    number = seen.get(len(piece), 0)
                    seen[len(piece)] = number + 1
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()),
                                 len(own), part, number))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = [c.split()[0] for c in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                if rows else [pa.array([], kind) for kind in kinds], names)
    return docs.select("doc_id", "text").mapInArrow(pieces, _PIECES)


def placed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (columns length, part, number and others)."""
    spark = pieces.sparkSession
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = (Window.partitionBy("length").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    bases = per_part.select("length", "part",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    counts = {r.length: r.n for r in
              per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(plan(counts, capacity))
    numbered = (pieces.join(bases, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("base")).drop("base", "part"))
    names = [c for c in numbered.columns if c != "number"]
    schema = ", ".join(f"`{n}` {numbered.schema[n].dataType.simpleString()}" for n in names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = places.value
        # Length and number as one ascending key.
        keys = rows[:, 0] * (1 << 48) + rows[:, 1]
        for batch in batches:
            length = batch["length"].to_numpy().astype(np.int64)
            number = batch["number"].to_numpy()
            row = rows[np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1]
            turn = number - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(row[:, 4] + turn // row[:, 3]),
                 pa.array(row[:, 5] + turn % row[:, 3] * length)],
                [*names, "sequence_id", "offset"])
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed(docs: DataFrame, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies: one row per piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    pieces = stored(cut(docs, end_id, tokenizer), f"{new_work_dir(docs.sparkSession, 'pieces')}/rows")
    return placed(pieces).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", "offset")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids."""
    return packed(read_table(spark, tables_dir, "documents"))
