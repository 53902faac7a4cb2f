"""Dashboard tables over live staged flights.

Each is one aggregation with partial (map-side) combining; per-airport daily
series are reduced before any window runs, so windows see at most one row per
airport and day.  NULL grouping values form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flight as X

CAUSES = [("carrier", "carrier_delay"), ("weather", "weather_delay"), ("nas", "nas_delay"),
          ("security", "security_delay"), ("late_aircraft", "late_aircraft_delay")]


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c).cast("long"))


def delay_kpis(stg: DataFrame) -> DataFrame:
    """Total and mean departure, arrival and security delay per airline and quarter."""
    return (stg.groupBy(
        "airline_code", F.year("flight_date").alias("year"),
        X.quarter_label("flight_date").alias("quarter"))
        .agg(_sum_long("departure_delay").alias("total_departure_delay"),
             F.avg("departure_delay").alias("avg_departure_delay"),
             _sum_long("arrival_delay").alias("total_arrival_delay"),
             F.avg("arrival_delay").alias("avg_arrival_delay"),
             _sum_long("security_delay").alias("total_security_delay"),
             F.avg("security_delay").alias("avg_security_delay")))


def on_time_performance(stg: DataFrame, threshold: int = 15) -> DataFrame:
    """Share of completed flights arriving less than ``threshold`` minutes late."""
    completed = ((F.col("is_cancelled") == "No") & (F.col("is_diverted") == "No")
                 & F.col("arrival_delay").isNotNull())
    return (stg.groupBy("airline_code", F.year("flight_date").alias("year"),
                        F.month("flight_date").alias("month"))
            .agg(F.count_if(completed).alias("completed_flights"),
                 F.count_if(completed & (F.col("arrival_delay") < threshold)).alias("on_time_flights"))
            .withColumn("on_time_share",
                        F.try_divide(F.col("on_time_flights").cast("double"),
                                     F.col("completed_flights").cast("double"))))


def disruption_breakdown(stg: DataFrame) -> DataFrame:
    """Cancellations by reason and diversions per airline and month."""
    cancelled = F.col("is_cancelled") == "Yes"
    reason = F.col("cancellation_reason")
    known = ["Carrier", "Weather", "National Air System", "Security"]
    return (stg.groupBy("airline_code", F.year("flight_date").alias("year"),
                        F.month("flight_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(cancelled).alias("cancelled"),
                 F.count_if(cancelled & (reason == "Carrier")).alias("cancelled_carrier"),
                 F.count_if(cancelled & (reason == "Weather")).alias("cancelled_weather"),
                 F.count_if(cancelled & (reason == "National Air System")).alias("cancelled_nas"),
                 F.count_if(cancelled & (reason == "Security")).alias("cancelled_security"),
                 F.count_if(cancelled & ~F.coalesce(reason.isin(known), F.lit(False)))
                 .alias("cancelled_unknown"),
                 F.count_if(F.col("is_diverted") == "Yes").alias("diverted")))


def delay_causes(stg: DataFrame) -> DataFrame:
    """Minutes and share of each of the five delay causes per airline.

    Aggregates first (five sums per airline), then unpivots the small result.
    """
    sums = stg.groupBy("airline_code").agg(*[
        F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(name) for name, c in CAUSES])
    total = sum((F.col(name) for name, _ in CAUSES), F.lit(0))
    return (sums.withColumn("total", total)
            .unpivot(["airline_code", "total"], [name for name, _ in CAUSES], "cause", "minutes")
            .select("airline_code", "cause", F.col("minutes").cast("long").alias("minutes"),
                    F.try_divide(F.col("minutes").cast("double"), F.col("total").cast("double")).alias("share")))


def airport_congestion(stg: DataFrame) -> DataFrame:
    """Departures, arrivals and mean taxi times per airport and hour of day.

    Each flight yields up to two movements via one ``inline`` over a two-element
    array, so the input is scanned once.
    """
    def hour(c: str) -> Column:
        return F.pmod(F.floor(F.col(c) / 100), F.lit(24)).cast("int")

    moves = F.array(
        F.struct(F.col("origin_airport_code").alias("airport_code"),
                 hour("actual_departure_time").alias("hour"),
                 F.col("actual_departure_time").isNotNull().alias("present"),
                 F.lit(True).alias("is_departure"), F.col("taxi_out_time").alias("taxi")),
        F.struct(F.col("destination_airport_code").alias("airport_code"),
                 hour("actual_arrival_time").alias("hour"),
                 F.col("actual_arrival_time").isNotNull().alias("present"),
                 F.lit(False).alias("is_departure"), F.col("taxi_in_time").alias("taxi")))
    dep = F.col("is_departure")
    return (stg.select(F.inline(moves)).where("present")
            .groupBy("airport_code", "hour")
            .agg(F.count_if(dep).alias("departures"), F.count_if(~dep).alias("arrivals"),
                 F.avg(F.when(dep, F.col("taxi"))).alias("avg_taxi_out"),
                 F.avg(F.when(~dep, F.col("taxi"))).alias("avg_taxi_in"))
            .select("airport_code", "hour", "departures", "arrivals",
                    (F.col("departures") + F.col("arrivals")).alias("movements"),
                    "avg_taxi_out", "avg_taxi_in"))


# Named grouping sets of the delay cube; bit order of grouping_id() follows CUBE_KEYS.
CUBE_KEYS = ["airline_code", "origin_airport_code", "destination_airport_code", "flight_date"]
CUBE_SETS = {
    "airline": ["airline_code"],
    "airport": ["origin_airport_code"],
    "route": ["origin_airport_code", "destination_airport_code"],
    "date": ["flight_date"],
    "all": [],
}


def _grouping_id_of(keys: list[str]) -> int:
    gid = 0
    for k in CUBE_KEYS:
        gid = (gid << 1) | (0 if k in keys else 1)
    return gid


def delay_cube(stg: DataFrame) -> DataFrame:
    """Arrival-delay measures for several grouping sets in one result."""
    expr = None
    for label, keys in CUBE_SETS.items():
        cond = F.col("__gid") == _grouping_id_of(keys)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    rolled = stg.groupingSets([[F.col(k) for k in keys] for keys in CUBE_SETS.values()], *CUBE_KEYS).agg(
        F.count("*").alias("flights"), F.count_if(F.col("arrival_delay") >= 15).alias("delayed_flights"),
        F.sum(F.col("arrival_delay").cast("long")).alias("total_arrival_delay"),
        F.count("arrival_delay").alias("__n"), F.grouping_id(*CUBE_KEYS).alias("__gid"))
    return rolled.select(
        expr.alias("grouping"), *CUBE_KEYS,
        F.col("flights").cast("long").alias("flights"),
        F.col("delayed_flights").cast("long").alias("delayed_flights"),
        F.col("total_arrival_delay").cast("long").alias("total_arrival_delay"),
        F.try_divide(F.col("total_arrival_delay").cast("double"),
                     F.col("__n").cast("double")).alias("avg_arrival_delay"))


def cancellation_spikes(stg: DataFrame, lookback: int = 7, factor: float = 3.0,
                        min_flights: int = 10) -> DataFrame:
    """Airport days whose cancellation rate exceeds ``factor`` x the trailing mean."""
    daily = (stg.where(F.col("origin_airport_code").isNotNull() & F.col("flight_date").isNotNull())
             .groupBy("origin_airport_code", "flight_date")
             .agg(F.count(F.lit(1)).alias("flights"),
                  F.count_if(F.col("is_cancelled") == "Yes").alias("cancelled"))
             .where(F.col("flights") >= min_flights)
             .withColumn("rate", F.col("cancelled") / F.col("flights")))
    w = (Window.partitionBy("origin_airport_code").orderBy("flight_date")
         .rowsBetween(-lookback, -1))
    return (daily.withColumn("trailing_mean", F.avg("rate").over(w))
            .withColumn("__prev", F.count(F.lit(1)).over(w))
            .where((F.col("__prev") >= 1) & (F.col("rate") > factor * F.col("trailing_mean")))
            .select("origin_airport_code", "flight_date", "flights", "cancelled", "rate",
                    "trailing_mean"))


def delay_percentiles_approx(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per airline."""
    q = F.percentile_approx("arrival_delay", [0.5, 0.9, 0.99], accuracy)
    return (stg.groupBy("airline_code")
            .agg(F.count("arrival_delay").alias("n"), q.alias("__q"))
            .select("airline_code", "n", F.col("__q")[0].cast("int").alias("p50"),
                    F.col("__q")[1].cast("int").alias("p90"),
                    F.col("__q")[2].cast("int").alias("p99")))


def route_count_approx(stg: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct (origin, destination) pairs per airline and month."""
    o, d = F.col("origin_airport_code"), F.col("destination_airport_code")
    pair = F.concat(o, F.lit("|"), d)  # NULL if either is
    return (stg.groupBy("airline_code", F.year("flight_date").alias("year"),
                        F.month("flight_date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair, F.lit(log2_buckets))).alias("routes")))


def weekday_and_period(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Flights and mean delays per weekday and part of the day of the scheduled departure.

    A flight without date or time counts under NULL.
    """
    days = dims["dim_date"].select("date_id", "day_name")
    periods = dims["dim_time"].select(F.col("time_id").alias("scheduled_departure_time_id"), "time_period")
    return (fact.join(F.broadcast(days), "date_id", "left")
            .join(F.broadcast(periods), "scheduled_departure_time_id", "left")
            .groupBy("day_name", "time_period")
            .agg(F.count("*").alias("flights"), F.avg("departure_delay").alias("avg_departure_delay"),
                 F.avg("arrival_delay").alias("avg_arrival_delay")))
