"""Route metrics per tumbling window: count, zero-filled means, cancellation rate.

The same aggregation serves batch and streaming inputs.  Windows are epoch
aligned and half-open, labelled by their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import flight as X


def zero_filled_avg(c: str) -> Column:
    """Mean with NULL counted as 0."""
    return F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))


def cancellation_rate(c: str = "cancelled") -> Column:
    """Sum of the flag / row count x 100; NULL when every flag is NULL."""
    return F.try_divide(F.sum(F.col(c).cast("double")), F.count(F.lit(1)).cast("double")) * 100


def route_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("flight_count"),
            zero_filled_avg("arr_delay").alias("avg_delay"),
            cancellation_rate().alias("cancellation_rate"),
            zero_filled_avg("taxi_out").alias("avg_taxi_out"),
            zero_filled_avg("taxi_in").alias("avg_taxi_in"),
            zero_filled_avg("air_time").alias("avg_air_time")]


def route_performance(df: DataFrame, time_col: str | Column, size: str = "30 seconds") -> DataFrame:
    """Per window and (origin, dest): the route metrics.  NULL codes are rejected."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    grouped = (df.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
               .groupBy(F.window(t, size).alias("__w"), "origin", "dest")
               .agg(*route_aggregates()))
    return finish_route_rows(grouped)


def finish_route_rows(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        F.col("__w.end").alias("window_end"), "origin", "dest",
        X.route_key("origin", "dest").alias("route"), "flight_count", "avg_delay",
        "cancellation_rate", "avg_taxi_out", "avg_taxi_in", "avg_air_time")
