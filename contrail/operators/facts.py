"""The flight fact: staged rows with their dimension keys.

Every lookup is a left equi-join, so no staged row is lost; an unmatched key
is NULL.  Calendar, clock and status dimensions have a fixed bound (1,095,
1,440 and 5 x 3 x 3 rows) and are always broadcast; the city dimensions are
broadcast only after their row count is checked, otherwise the join shuffles.
The six clock roles share one broadcast of the clock dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FACT_NAMES

# Staged clock columns and the fact keys they give, in fact order.
TIME_ROLES = [
    ("scheduled_departure_time", "scheduled_departure_time_id"),
    ("actual_departure_time", "actual_departure_time_id"),
    ("wheels_off_time", "wheels_off_time_id"),
    ("wheels_on_time", "wheels_on_time_id"),
    ("scheduled_arrival_time", "scheduled_arrival_time_id"),
    ("actual_arrival_time", "actual_arrival_time_id"),
]

MEASURE_COLUMNS = [
    "departure_delay", "taxi_out_time", "taxi_in_time", "arrival_delay",
    "scheduled_flight_duration", "actual_flight_duration", "air_time", "distance",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only when the dimension is proven small enough."""
    return F.broadcast(dim) if dim.count() <= row_limit else dim


def lookup_date(stg: DataFrame, dates: DataFrame) -> DataFrame:
    d = F.broadcast(dates.select(F.col("date_day").alias("__date_day"), "date_id"))
    return stg.join(d, stg["flight_date"] == d["__date_day"], "left").drop("__date_day")


def lookup_time_roles(stg: DataFrame, times: DataFrame,
                      roles: list[tuple[str, str]] = TIME_ROLES) -> DataFrame:
    out = stg
    for source, key in roles:
        t = F.broadcast(times.select(F.col("hhmm").alias(f"__hhmm_{key}"),
                                     F.col("time_id").alias(key)))
        out = out.join(t, out[source] == t[f"__hhmm_{key}"], "left").drop(f"__hhmm_{key}")
    return out


def lookup_origin(stg: DataFrame, dim: DataFrame, broadcast: bool = True,
                  null_safe: bool = False) -> DataFrame:
    return _lookup_city(stg, dim, "origin", "origin_id", broadcast, null_safe)


def lookup_destination(stg: DataFrame, dim: DataFrame, broadcast: bool = True,
                       null_safe: bool = False) -> DataFrame:
    return _lookup_city(stg, dim, "destination", "destination_id", broadcast, null_safe)


def _lookup_city(stg, dim, side, key, broadcast, null_safe):
    d = dim.select(F.col(key), F.col("city").alias(f"__{side}_city"),
                   F.col("state").alias(f"__{side}_state"))
    if broadcast:
        d = sized_broadcast(d)
    eq = (lambda a, b: a.eqNullSafe(b)) if null_safe else (lambda a, b: a == b)
    cond = eq(stg[f"{side}_city"], d[f"__{side}_city"]) & eq(stg[f"{side}_state"], d[f"__{side}_state"])
    return stg.join(d, cond, "left").drop(f"__{side}_city", f"__{side}_state")


def lookup_status(stg: DataFrame, dim: DataFrame, match_reason: bool = True) -> DataFrame:
    """Status key on (cancelled, diverted[, reason]); without the reason,
    cancelled flights fan out once per cancelled member."""
    d = F.broadcast(dim.select(
        "status_id", F.col("cancellation_reason").alias("__s_reason"),
        F.col("is_cancelled").alias("__s_cancelled"), F.col("is_diverted").alias("__s_diverted")))
    cond = (stg["is_cancelled"] == d["__s_cancelled"]) & (stg["is_diverted"] == d["__s_diverted"])
    if match_reason:
        cond = cond & (stg["cancellation_reason"] == d["__s_reason"])
    return stg.join(d, cond, "left").drop("__s_reason", "__s_cancelled", "__s_diverted")


def fact_flights(stg: DataFrame, dates: DataFrame, times: DataFrame, origins: DataFrame,
                 destinations: DataFrame, statuses: DataFrame, match_reason: bool = True,
                 keep_id: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 25 fact columns (``id`` first when ``keep_id``), then the staged columns to ``carry`` along."""
    out = lookup_date(stg, dates)
    out = lookup_time_roles(out, times)
    out = lookup_origin(out, origins)
    out = lookup_destination(out, destinations)
    out = lookup_status(out, statuses, match_reason=match_reason)
    cols = (["id"] if keep_id else []) + FACT_NAMES + list(carry)
    return out.select(*cols)
