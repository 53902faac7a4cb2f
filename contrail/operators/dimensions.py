"""Star-schema dimensions: generated calendar and clock, derived members.

Generated dimensions come from ``spark.range`` with a fixed row count.  Derived
dimensions are the distinct natural-key tuples of the staged rows (a partial
aggregate), numbered densely in natural-key order, NULLs last, by the
range-partitioned sequence, never a one-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import flight as X
from ..session import new_work_dir
from .sequence import assign_sequence

# Natural keys and id names of the derived dimensions, in numbering order.
ORIGIN = {"id": "origin_id", "source": ["origin_city", "origin_state"],
          "names": ["city", "state"], "order": ["city", "state"]}
DESTINATION = {"id": "destination_id", "source": ["destination_city", "destination_state"],
               "names": ["city", "state"], "order": ["city", "state"]}
FLIGHT_STATUS = {"id": "status_id",
                 "source": ["cancellation_reason", "is_cancelled", "is_diverted"],
                 "names": ["cancellation_reason", "is_cancelled", "is_diverted"],
                 "order": ["is_cancelled", "cancellation_reason", "is_diverted"]}
DIMENSIONS = {"dim_origin": ORIGIN, "dim_destination": DESTINATION,
              "dim_flight_status": FLIGHT_STATUS}


def dim_date(spark: SparkSession, start: str = "2023-01-01", days: int = 1095,
             as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Calendar of ``days`` dates from ``start``, cut at ``as_of`` (default today)."""
    day = F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int"))
    cutoff = (F.current_date() if as_of is None else
              as_of if isinstance(as_of, Column) else F.to_date(F.lit(str(as_of))))
    date_id, date_string = X.date_keys("date_day")
    return (spark.range(days).select(day.alias("date_day"))
            .where(F.col("date_day") <= cutoff)
            .select(
                "date_day", date_id.alias("date_id"),
                F.year("date_day").alias("year"), F.month("date_day").alias("month"),
                F.dayofmonth("date_day").alias("day"),
                X.quarter_label("date_day").alias("quarter"),
                date_string.alias("date_string"),
                X.day_of_week_sunday0("date_day").cast("int").alias("day_of_week"),
                F.date_format("date_day", "EEE").alias("day_name"),
                F.date_format("date_day", "MMM").alias("month_name"),
                F.weekofyear("date_day").alias("week_of_year"))
            .orderBy("date_day"))


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day; ``time_id`` = minute of day + 1."""
    hour, minute, hhmm = X.minute_to_hhmm("id")
    return (spark.range(1440).select(
        (F.col("id") + 1).cast("int").alias("time_id"), hhmm.alias("hhmm"),
        hour.alias("hour"), minute.alias("minute"))
        .withColumn("time_period", X.time_period("hour"))
        .orderBy("time_id"))


def _order_cols(names: list[str]) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def distinct_members(staged: DataFrame, spec: dict) -> DataFrame:
    """Distinct natural-key tuples, NULL tuples included."""
    return (staged.select(*[F.col(s).alias(n) for s, n in zip(spec["source"], spec["names"])])
            .distinct())


def members_once(staged: DataFrame) -> dict[str, DataFrame]:
    """The natural keys of every derived dimension, found in one pass over ``staged`` and stored.

    Each has the staged columns of its dimension, so it can stand in for ``staged``.
    """
    width = max(len(spec["source"]) for spec in DIMENSIONS.values())
    keys = F.array(*[F.struct(F.lit(name).alias("dimension"), *[
        (F.col(spec["source"][i]) if i < len(spec["source"]) else F.lit(None).cast("string")).alias(f"part{i}")
        for i in range(width)]) for name, spec in DIMENSIONS.items()])
    path = f"{new_work_dir(staged.sparkSession, 'members')}/members"
    staged.select(F.inline(keys)).distinct().write.parquet(path)
    found = staged.sparkSession.read.parquet(path)
    return {name: found.where(F.col("dimension") == name).select(
        *[F.col(f"part{i}").alias(source) for i, source in enumerate(spec["source"])])
        for name, spec in DIMENSIONS.items()}


def build_dimension(staged: DataFrame, spec: dict) -> DataFrame:
    """Members numbered 1..n in natural-key order (code point, NULLs last)."""
    members = distinct_members(staged, spec)
    numbered = assign_sequence(members, _order_cols(spec["order"]), name=spec["id"])
    return numbered.select(F.col(spec["id"]).cast("int").alias(spec["id"]), *spec["names"])


def dim_origin(staged: DataFrame) -> DataFrame:
    return build_dimension(staged, ORIGIN)


def dim_destination(staged: DataFrame) -> DataFrame:
    return build_dimension(staged, DESTINATION)


def dim_flight_status(staged: DataFrame) -> DataFrame:
    return build_dimension(staged, FLIGHT_STATUS)


def null_safe_match(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    cond = None
    for n in names:
        c = left[n].eqNullSafe(right[n])
        cond = c if cond is None else cond & c
    return cond


def refresh_dimension(existing: DataFrame | None, staged: DataFrame, spec: dict) -> DataFrame:
    """New members only, numbered after the existing maximum id.

    Members match null-safely so a tuple with a NULL part is never added twice;
    existing members keep their ids and none is removed.
    """
    members = distinct_members(staged, spec)
    if existing is None:
        return build_dimension(staged, spec)
    known = existing.select(*spec["names"])
    new = members.join(known, null_safe_match(members, known, spec["names"]), "left_anti")
    top = existing.agg(F.max(spec["id"])).first()[0] or 0
    numbered = assign_sequence(new, _order_cols(spec["order"]), name=spec["id"], start=top + 1)
    return numbered.select(F.col(spec["id"]).cast("int").alias(spec["id"]), *spec["names"])
