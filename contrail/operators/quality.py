"""Data-quality checks on the raw log and the star schema.

Each check is a single scan with conditional aggregates.  Relationship checks
look every key up in one chain of left joins against the parents' distinct
keys, so the fact is read once for all ten keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .facts import sized_broadcast

PASS, WARN, ERROR, FAIL = "pass", "warn", "error", "fail"


def instant(value: dt.datetime | str | Column) -> Column:
    """A timestamp literal; naive datetimes and text are read as UTC, whatever
    the session time zone."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def check_freshness(df: DataFrame, column: str, now: dt.datetime | str | Column,
                    warn_after: dt.timedelta = dt.timedelta(hours=4),
                    error_after: dt.timedelta = dt.timedelta(days=9)) -> DataFrame:
    """One row: newest ``column`` value, its age in whole seconds, and a status.

    Error when the age exceeds ``error_after`` or there is no value; warn when
    it exceeds ``warn_after``; an age equal to a limit does not exceed it.
    """
    now_c = instant(now)
    newest = F.max(F.col(column))
    age_us = F.unix_micros(now_c) - F.unix_micros(F.col("max_loaded_at"))
    age = F.floor(age_us / F.lit(1_000_000)).cast("long")
    warn_s, err_s = int(warn_after.total_seconds()), int(error_after.total_seconds())

    def over(seconds: int) -> Column:
        return age_us > F.lit(seconds * 1_000_000)

    return (df.agg(newest.alias("max_loaded_at"))
            .select("max_loaded_at", age.alias("age_seconds"),
                    F.when(F.col("max_loaded_at").isNull() | over(err_s), F.lit(ERROR))
                    .when(over(warn_s), F.lit(WARN)).otherwise(F.lit(PASS)).alias("status")))


def _orphans(child: DataFrame, checks: list[tuple]) -> tuple[DataFrame, list[Column]]:
    """``child`` with a mark for each key that its parent has, and the counts of keys without parent."""
    out, flags = child, []
    for i, (column, parent, parent_key, bounded) in enumerate(checks):
        marker = f"__hit{i}"
        keys = parent.select(F.col(parent_key).alias(f"__k{i}")).distinct().withColumn(marker, F.lit(True))
        keys = F.broadcast(keys) if bounded else sized_broadcast(keys)
        out = out.join(keys, out[column] == F.col(f"__k{i}"), "left").drop(f"__k{i}")
        flags.append(F.count_if(F.col(column).isNotNull() & F.col(marker).isNull()))
    return out, flags


def _verdict() -> Column:
    return F.when(F.col("failures") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status")


def check_relationships(child: DataFrame, checks: list[tuple]) -> DataFrame:
    """One row per (child column, parent, parent key[, bounded]): failures and status.

    A row fails when its key is not NULL and equals no parent key.  Parents
    marked bounded (fixed-size dimensions) are broadcast directly; others only
    after their key count is checked.
    """
    checks = [tuple(c) + (False,) if len(c) == 3 else tuple(c) for c in checks]
    names = [c[0] for c in checks]
    marked, flags = _orphans(child.select(*names), checks)
    counts = marked.agg(*[flag.alias(name) for flag, name in zip(flags, names)])
    return _unpivot_counts(counts, names, "column_name", "failures").select("*", _verdict())


def _unpivot_counts(counts: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return counts.unpivot([], names, name_col, value_col) \
        .select(name_col, F.col(value_col).cast("long").alias(value_col))


def negative_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows whose value is below 0 (zero and NULL pass)."""
    counts = df.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    return _unpivot_counts(counts, columns, "column_name", "records")


def check_non_negative(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns with at least one negative value; empty when every check passes."""
    return negative_counts(df, columns).where(F.col("records") > 0)


def check_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """The offending rows themselves."""
    return df.where(predicate)


def check_unique(df: DataFrame, keys: list[str], count_name: str = "occurrences") -> DataFrame:
    """Key tuples that occur on more than one row (NULL keys group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_accepted_values(df: DataFrame, accepted: dict[str, list]) -> DataFrame:
    """(column, offending value as text, rows) for non-NULL values outside their set.

    The checked columns are turned into (name, value) pairs with one
    ``inline``, filtered, then grouped: one scan, one small aggregate.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (F.col(c).isNotNull() & ~F.col(c).isin(vals)).alias("bad"))
        for c, vals in accepted.items()])
    return (df.select(F.inline(pairs)).where("bad")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences")))


def quality_report(fact: DataFrame, relationships: list[tuple], measures: list[str]) -> DataFrame:
    """One verdict per check, relationships_<column> and non_negative_<column>, in one pass over ``fact``."""
    marked, flags = _orphans(fact.select(*[c[0] for c in relationships], *measures), relationships)
    names = [f"relationships_{c[0]}" for c in relationships] + [f"non_negative_{m}" for m in measures]
    flags += [F.count_if(F.col(m) < 0) for m in measures]
    counts = marked.agg(*[flag.alias(name) for flag, name in zip(flags, names)])
    return _unpivot_counts(counts, names, "check_name", "failures").select("*", _verdict())
