"""Streaming jobs: stream equals batch, and restarts resume without loss or repeats."""

import json

import pytest
from pyspark.sql import functions as F

from contrail.operators import messages as M
from contrail.schemas import PAYLOAD_FIELDS


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_source(spark, d, tmp_path):
    msgs = spark.read.parquet(f"{d}/change_messages.parquet")
    cut = msgs.groupBy("topic", "partition").agg(F.percentile("offset", 0.5).alias("m"))
    marked = msgs.join(cut, ["topic", "partition"])
    first = str(tmp_path / "first")
    second = str(tmp_path / "second")
    marked.where("offset < m").drop("m").write.parquet(first)
    marked.where("offset >= m").drop("m").write.parquet(second)
    return first, second


def test_which_drifted_messages_are_readable(spark):
    """The payloads are made up for the test."""
    fields = {n: None for n, _ in PAYLOAD_FIELDS} | {"id": 1, "__op": "u", "__source_ts_ms": 5, "cancelled": 0}

    def letter(*without, **values):
        return json.dumps({"schema": {}, "payload": {k: v for k, v in (fields | values).items() if k not in without}})
    letters = [letter(tail="x"), letter("taxi_in"), letter(tail="x", id=None), letter(tail=[1], cancelled=2 ** 40),
               letter(tail="x", taxi_in="4"), letter(tail={"a": 1}, dep_delay=4), letter("id"), letter("id", ID=4),
               letter(tail="x", year=4.5), letter(Dest="x", dest="é"), letter(tail="x", __op=None)]
    rows = [(0, i, text, "drift") for i, text in enumerate(letters)] + [(0, 90, letter(), "type"), (0, 91, "{", "malformed")]
    judged = M.tolerant(spark.createDataFrame(rows, "partition int, offset long, value string, reason string"))
    got = {r.offset: r for r in M.recovered_rows(judged).collect()}
    assert sorted(got) == [0, 1, 5, 9]
    assert (got[5].dep_delay, got[9].dest, got[1].taxi_in, got[0].operation) == (4.0, "é", None, "u")
