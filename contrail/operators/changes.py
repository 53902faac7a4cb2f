"""Change-log reduction: the current state of each flight.

The newest change per ``id`` is picked with ``max_by`` over a struct ordering
key, a partial (map-side) aggregate.  A hot id therefore collapses to one row
per input partition before the shuffle instead of being sorted whole in one
task, as a ``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FLIGHT_NAMES

LATEST_NAMES = ["id"] + FLIGHT_NAMES + ["operation", "event_time", "ingestion_time"]


def is_delete(isdelete: Column, operation: Column) -> Column:
    """True when the change is a delete (flag set or operation 'd')."""
    return F.coalesce(isdelete, F.lit(False)) | F.coalesce(operation == "d", F.lit(False))


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Struct comparison puts NULL fields first, so NULL order values count as
    oldest.  Exact ties resolve to any one of the tied rows.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    key_order = F.struct(*order)
    payload = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(*keys)
            .agg(F.max_by(payload, key_order).alias("__row"))
            .select(*keys, "__row.*"))


def latest_changes(raw: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Newest change per non-NULL ``id`` by (event_time, ingestion_time).

    Ids whose newest change is a delete are removed unless ``keep_deleted``;
    the ``isDelete`` flag of the newest row is kept for later merges.
    """
    cols = [c for c in LATEST_NAMES if c != "id"] + ["isDelete"]
    newest = newest_per_key(
        raw.where(F.col("id").isNotNull()), ["id"],
        [F.col("event_time"), F.col("ingestion_time")], cols)
    if not keep_deleted:
        newest = newest.where(~is_delete(F.col("isDelete"), F.col("operation")))
    return newest


def cdc_latest(raw: DataFrame) -> DataFrame:
    """Current flights: id, 35 flight columns, operation, event_time, ingestion_time."""
    return latest_changes(raw).select(*LATEST_NAMES)


def version_history(raw: DataFrame) -> DataFrame:
    """Every version of each flight with the time span in which it was current.

    Deliveries of one change (equal id and event time) count once, with the
    newest ingestion time.  A version ends where the next change begins, a
    delete included; a delete itself is no version.  Changes without event time
    come first.  Rows without id are left out.
    """
    columns = [*FLIGHT_NAMES, "isDelete", "operation"]
    once = newest_per_key(raw.where(F.col("id").isNotNull()), ["id", "event_time"], [F.col("ingestion_time")], columns)
    in_time = Window.partitionBy("id").orderBy("event_time")
    alive = ~is_delete(F.col("isDelete"), F.col("operation"))
    return (once.withColumns({"alive": alive, "until": F.lead("event_time").over(in_time),
                              "version": F.count_if(alive).over(in_time).cast("int")})
            .where("alive").select(
                "id", "version", F.timestamp_millis("event_time").alias("valid_from"),
                F.timestamp_millis("until").alias("valid_to"), *FLIGHT_NAMES, "operation"))
