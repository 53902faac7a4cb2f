"""Shared helpers: compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

from contrail.schemas import LANDED_SCHEMA

TABLE_NAMES = ["raw_flights", "change_messages", "flat_flight_messages", "flight_csv_lines",
               "orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{scale}")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: {a} != {b}"


def write_flight_changes(spark, folder, *flights: dict) -> str:
    """A raw_flights table in ``folder`` with a file for each made-up flight; returns the folder."""
    defaults = {"year": 2025, "month": 6, "day_of_month": 1, "fl_date": 1748736000000, "event_time": 1767139200000, "operation": "c", "isDelete": False,
                "ingestion_time": dt.datetime(2025, 12, 31, 23, tzinfo=dt.timezone.utc), "failure_count": 0,
                "cancelled": 0, "diverted": 0}
    for number, flight in enumerate(flights):
        row = defaults | {"id": number} | flight
        (spark.createDataFrame([tuple(row.get(n) for n in LANDED_SCHEMA.names)], LANDED_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{folder}/raw_flights.parquet"))
    return str(folder)
