"""Dashboard jobs: delay, punctuality, disruption and congestion tables.

All read the live flights (newest change per id, deletes removed, staged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboards as D
from .star import LIVE_STAGED_SQL, live_flights


def delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean departure, arrival and security delay per airline and quarter."""
    return D.delay_kpis(live_flights(
        spark, tables_dir, "airline_code", "flight_date", "departure_delay", "arrival_delay", "security_delay"))


def on_time_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of completed flights less than 15 minutes late per airline and month."""
    return D.on_time_performance(live_flights(
        spark, tables_dir, "airline_code", "flight_date", "is_cancelled", "is_diverted", "arrival_delay"))


def disruption_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations by reason and diversions per airline and month."""
    return D.disruption_breakdown(live_flights(
        spark, tables_dir, "airline_code", "flight_date", "is_cancelled", "cancellation_reason", "is_diverted"))


def delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and share of the five delay causes per airline."""
    return D.delay_causes(live_flights(
        spark, tables_dir, "airline_code", *[column for _, column in D.CAUSES]))


def airport_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and mean taxi times per airport and hour."""
    return D.airport_congestion(live_flights(
        spark, tables_dir, "origin_airport_code", "destination_airport_code", "actual_departure_time",
        "actual_arrival_time", "taxi_out_time", "taxi_in_time"))


def delay_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-delay measures by airline, airport, route, date and in total."""
    return D.delay_cube(live_flights(
        spark, tables_dir, *D.CUBE_KEYS, "arrival_delay"))


def cancellation_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport days with a cancellation rate above 3x the trailing 7-day mean."""
    return D.cancellation_spikes(live_flights(
        spark, tables_dir, "origin_airport_code", "flight_date", "is_cancelled"))


def delay_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 arrival delay per airline."""
    return D.delay_percentiles_approx(live_flights(
        spark, tables_dir, "airline_code", "arrival_delay"))


def route_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct routes per airline and month."""
    return D.route_count_approx(live_flights(
        spark, tables_dir, "airline_code", "flight_date", "origin_airport_code", "destination_airport_code"))


# The same tables stated in SQL (DuckDB dialect), used to test the jobs.

DELAY_KPIS_SQL = f"""SELECT airline_code, CAST(year(flight_date) AS INTEGER) AS year,
  'Q' || CAST(quarter(flight_date) AS VARCHAR) AS quarter,
  CAST(sum(departure_delay) AS BIGINT) AS total_departure_delay,
  avg(departure_delay) AS avg_departure_delay,
  CAST(sum(arrival_delay) AS BIGINT) AS total_arrival_delay,
  avg(arrival_delay) AS avg_arrival_delay,
  CAST(sum(security_delay) AS BIGINT) AS total_security_delay,
  avg(security_delay) AS avg_security_delay
FROM ({LIVE_STAGED_SQL}) GROUP BY ALL"""

ON_TIME_PERFORMANCE_SQL = f"""SELECT airline_code, CAST(year(flight_date) AS INTEGER) AS year,
  CAST(month(flight_date) AS INTEGER) AS month,
  count(*) FILTER (WHERE c) AS completed_flights,
  count(*) FILTER (WHERE c AND arrival_delay < 15) AS on_time_flights,
  CASE WHEN count(*) FILTER (WHERE c) > 0 THEN
    CAST(count(*) FILTER (WHERE c AND arrival_delay < 15) AS DOUBLE) / count(*) FILTER (WHERE c)
  END AS on_time_share
FROM (SELECT *, coalesce(is_cancelled = 'No' AND is_diverted = 'No'
                         AND arrival_delay IS NOT NULL, false) AS c FROM ({LIVE_STAGED_SQL}))
GROUP BY 1, 2, 3"""

DISRUPTION_BREAKDOWN_SQL = f"""SELECT airline_code, CAST(year(flight_date) AS INTEGER) AS year,
  CAST(month(flight_date) AS INTEGER) AS month, count(*) AS flights,
  count(*) FILTER (WHERE is_cancelled = 'Yes') AS cancelled,
  count(*) FILTER (WHERE is_cancelled = 'Yes' AND cancellation_reason = 'Carrier') AS cancelled_carrier,
  count(*) FILTER (WHERE is_cancelled = 'Yes' AND cancellation_reason = 'Weather') AS cancelled_weather,
  count(*) FILTER (WHERE is_cancelled = 'Yes' AND cancellation_reason = 'National Air System') AS cancelled_nas,
  count(*) FILTER (WHERE is_cancelled = 'Yes' AND cancellation_reason = 'Security') AS cancelled_security,
  count(*) FILTER (WHERE is_cancelled = 'Yes' AND cancellation_reason NOT IN
                   ('Carrier', 'Weather', 'National Air System', 'Security')) AS cancelled_unknown,
  count(*) FILTER (WHERE is_diverted = 'Yes') AS diverted
FROM ({LIVE_STAGED_SQL}) GROUP BY 1, 2, 3"""

DELAY_CAUSES_SQL = f"""WITH s AS (
  SELECT airline_code,
    CAST(coalesce(sum(carrier_delay), 0) AS BIGINT) AS carrier,
    CAST(coalesce(sum(weather_delay), 0) AS BIGINT) AS weather,
    CAST(coalesce(sum(nas_delay), 0) AS BIGINT) AS nas,
    CAST(coalesce(sum(security_delay), 0) AS BIGINT) AS security,
    CAST(coalesce(sum(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft
  FROM ({LIVE_STAGED_SQL}) GROUP BY 1),
t AS (SELECT *, carrier + weather + nas + security + late_aircraft AS total FROM s),
u AS (SELECT airline_code, cause, minutes, total
  FROM t UNPIVOT (minutes FOR cause IN (carrier, weather, nas, security, late_aircraft)))
SELECT airline_code, cause, CAST(minutes AS BIGINT) AS minutes,
  CASE WHEN total <> 0 THEN CAST(minutes AS DOUBLE) / total END AS share FROM u"""

AIRPORT_CONGESTION_SQL = f"""WITH s AS ({LIVE_STAGED_SQL}), m AS (
  SELECT origin_airport_code AS airport_code,
    CAST(((actual_departure_time // 100) % 24 + 24) % 24 AS INTEGER) AS hour,
    true AS dep, taxi_out_time AS taxi FROM s WHERE actual_departure_time IS NOT NULL
  UNION ALL
  SELECT destination_airport_code, CAST(((actual_arrival_time // 100) % 24 + 24) % 24 AS INTEGER),
    false, taxi_in_time FROM s WHERE actual_arrival_time IS NOT NULL)
SELECT airport_code, hour, count(*) FILTER (WHERE dep) AS departures,
  count(*) FILTER (WHERE NOT dep) AS arrivals, count(*) AS movements,
  avg(taxi) FILTER (WHERE dep) AS avg_taxi_out, avg(taxi) FILTER (WHERE NOT dep) AS avg_taxi_in
FROM m GROUP BY 1, 2"""

DELAY_CUBE_SQL = f"""SELECT CASE grouping(airline_code, origin_airport_code,
    destination_airport_code, flight_date)
    WHEN 7 THEN 'airline' WHEN 11 THEN 'airport' WHEN 9 THEN 'route' WHEN 14 THEN 'date'
    WHEN 15 THEN 'all' END AS grouping,
  airline_code, origin_airport_code, destination_airport_code, flight_date,
  count(*) AS flights, count(*) FILTER (WHERE arrival_delay >= 15) AS delayed_flights,
  CAST(sum(arrival_delay) AS BIGINT) AS total_arrival_delay, avg(arrival_delay) AS avg_arrival_delay
FROM ({LIVE_STAGED_SQL})
GROUP BY GROUPING SETS ((airline_code), (origin_airport_code),
  (origin_airport_code, destination_airport_code), (flight_date), ())"""

CANCELLATION_SPIKES_SQL = f"""WITH d AS (
  SELECT origin_airport_code, flight_date, count(*) AS flights,
    count(*) FILTER (WHERE is_cancelled = 'Yes') AS cancelled
  FROM ({LIVE_STAGED_SQL})
  WHERE origin_airport_code IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2
  HAVING count(*) >= 10),
w AS (SELECT *, CAST(cancelled AS DOUBLE) / flights AS rate,
    avg(CAST(cancelled AS DOUBLE) / flights) OVER (PARTITION BY origin_airport_code
      ORDER BY flight_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean,
    count(*) OVER (PARTITION BY origin_airport_code ORDER BY flight_date
      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prev
  FROM d)
SELECT origin_airport_code, flight_date, flights, cancelled, rate, trailing_mean
FROM w WHERE prev >= 1 AND rate > 3 * trailing_mean"""
