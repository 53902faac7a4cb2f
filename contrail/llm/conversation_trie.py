"""A prefix trie over conversations, built by halving them as a van Emde Boas layout does.

Every distinct sequence of first turns is a node.  Conversations are cut at half
depth, the halves again, and so on, all pieces of one size at once.  On the way
down each cut prefix gets a name, from which both halves go on independently.
On the way up the totals of the lower tries are grafted onto the nodes above
the cut.  So the number of rounds grows with the logarithm of the longest
conversation, and no conversation, however long, is gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import assign_sequence
from ..session import new_work_dir
from .shared import stored

#: Members that end at one node are joined into texts by ranges of this many ids.
ID_RANGE = 1 << 16
NAME = ["name_a", "name_b"]
NODE = ["depth", *NAME]


def turns_in_order(turns: DataFrame) -> DataFrame:
    """conv_id, at (0, 1, ...), a 128-bit hash of the turn there (name_a, name_b) and its text's UTF-8 bytes.

    Turns follow their number, null first; of equal numbers, role and then text decide.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    placed = assign_sequence(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")], "place")
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    at = F.col("place") - F.col("first")
    return placed.join(first, "conv_id").select(
        "conv_id", at.alias("at"), F.xxhash64(at, "role", "text").alias("name_a"),
        F.xxhash64(F.lit("second"), "text", "role", at).alias("name_b"), F.octet_length("text").alias("n_bytes"))


def named_prefixes(turns: DataFrame, height: int, folder: str) -> DataFrame:
    """conv_id, depth, name of the first ``depth`` turns, name of those before the last, and its n_bytes.

    The name of a sequence combines the hashes of its turns, which hold their places.
    """
    pieces = [stored(turns, f"{folder}/pieces-1")]
    size = 1
    while size < height:      # what each piece, and its upper half, adds to a name
        upper = F.col("at") % 2 == 0
        pieces.append(stored(pieces[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(
            *[F.bit_xor(n).alias(n) for n in NAME],
            *[F.bit_xor(F.when(upper, F.col(n)).otherwise(0)).alias(f"upper_{n}") for n in NAME]),
            f"{folder}/pieces-{2 * size}"))
        size *= 2
    start = pieces[-1].withColumns({f"before_{n}": F.lit(0).cast("long") for n in NAME})
    for halves in reversed(pieces[:-1]):
        cut = start.select("conv_id", F.col("at").alias("whole"),
                           *[F.col(f"{p}_{n}").alias(f"{p}_cut_{n}") for n in NAME for p in ("before", "upper")])
        lower = F.col("at") % 2 == 1
        start = (halves.withColumn("whole", F.shiftright("at", 1)).join(cut, ["conv_id", "whole"])
                 .withColumns({f"before_{n}": F.col(f"before_cut_{n}").bitwiseXOR(
                     F.when(lower, F.col(f"upper_cut_{n}")).otherwise(0)) for n in NAME})
                 .select(*halves.columns, *[f"before_{n}" for n in NAME]))
    return start.select("conv_id", (F.col("at") + 1).cast("long").alias("depth"),
                        *[F.col(n).bitwiseXOR(F.col(f"before_{n}")).alias(n) for n in NAME],
                        *[f"before_{n}" for n in NAME], "n_bytes")


def grafted(nodes: DataFrame, names: DataFrame, totals: list[str], height: int, folder: str) -> DataFrame:
    """``nodes`` with the columns ``totals`` summed over each node's subtree.

    Each node has a conversation ``conv_id`` that leads through it; ``names``
    tells the nodes on the way of every conversation.
    """
    def piece(size: int) -> Column:
        return F.floor(F.col("depth") / size)

    sums = nodes.select(*NODE, "conv_id", *totals)
    size = 1
    while size <= height:
        sums = stored(sums, f"{folder}/totals-{size}")
        roots = (sums.where(F.col("depth") % (2 * size) == size)
                 .select("conv_id", piece(2 * size).alias("piece"), *[F.col(t).alias(f"lower_{t}") for t in totals]))
        above = names.where(F.col("depth") % (2 * size) < size).select("conv_id", piece(2 * size).alias("piece"), *NODE)
        grafts = (above.join(roots, ["conv_id", "piece"]).groupBy(*NODE)
                  .agg(*[F.sum(f"lower_{t}").alias(f"lower_{t}") for t in totals]))
        sums = sums.join(grafts, NODE, "left").select(
            *NODE, "conv_id", *[(F.col(t) + F.coalesce(f"lower_{t}", F.lit(0))).alias(t) for t in totals])
        size *= 2
    return nodes.drop(*totals).join(sums.drop("conv_id"), NODE)


def ends_hashes(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the comma-joined ids of the conversations that end there, ascending.

    However many they are, a task holds one range of ids at a time.
    """
    texts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch[c].to_pylist() for c in (*NODE, "ids")]):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            if done:
                yield _hash_rows(done)
        if node:
            yield _hash_rows([(*node, state.hexdigest())])
    return (texts.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
            .mapInArrow(run, "depth long, name_a long, name_b long, ends_sha256 string"))


def _hash_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*NODE, "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), one row for each node.

    ``conversations`` (conv_id) may name further ones, without turns.  A node
    has the smallest conv_id among its members (conversations that start with
    it), its depth, its parent's smallest member, the numbers of members,
    children and leaves below or at it, the bytes saved by storing shared turns
    once in its subtree, and a hash of the members that end there.  Null roles
    and texts are empty; turns without conv_id are left out.  Without
    conversations there is no node.
    """
    folder = new_work_dir(turns.sparkSession, "trie")
    ordered = stored(turns_in_order(turns), f"{folder}/turns")
    height = (ordered.agg(F.max("at")).first()[0] or 0) + 1
    lengths = ordered.groupBy("conv_id").agg(F.count("*").alias("length"))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select("conv_id").distinct()
        lengths = lengths.join(every, "conv_id", "full").select("conv_id", F.coalesce("length", F.lit(0)).alias("length"))
    nothing = F.lit(0).cast("long")
    roots = lengths.select("conv_id", nothing.alias("depth"), *[nothing.alias(n) for n in NAME],
                           *[F.lit(None).cast("long").alias(f"before_{n}") for n in NAME], F.lit(0).alias("n_bytes"))
    names = stored(named_prefixes(ordered, height, folder).unionByName(roots), f"{folder}/names")

    nodes = stored(names.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        *[F.min(f"before_{n}").alias(f"before_{n}") for n in NAME]), f"{folder}/nodes")
    to_parent = [(F.col("depth") - 1).alias("depth"), *[F.col(f"before_{n}").alias(n) for n in NAME]]
    children = nodes.where("depth > 0").select(*to_parent).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", nothing),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes")})
    whole = grafted(stored(counted, f"{folder}/counted"), names, ["n_leaves", "saved_tokens"], height, folder)

    ends = names.join(lengths, "conv_id").where("depth = length").select(*NODE, "conv_id")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(n).alias(f"before_{n}") for n in NAME],
                           F.col("conv_id").alias("parent_conv_id"))
    return (whole.join(ends_hashes(ends), NODE, "left")
            .join(parents, ["depth", *[f"before_{n}" for n in NAME]], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
