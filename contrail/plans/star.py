"""Star-schema jobs over the raw flight change log, row for row.

The staged view, the three derived dimensions and the fact are built over all
raw rows, as the nightly models do; ``live_flights`` is the reduced input that
dashboards read (newest change per flight, deletes removed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, dimensions, facts, staging
from ..schemas import FLIGHT_NAMES, STAGED_NAMES
from ..sources.tables import read_table

FACT_AS_OF = dt.date(2025, 12, 31)


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_flights")


def stage_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw change row renamed, cast and decoded into 35 staged columns."""
    return staging.stage_flights(raw_flights(spark, tables_dir))


def cdc_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per flight id; ids whose newest change is a delete are gone."""
    return changes.cdc_latest(raw_flights(spark, tables_dir))


def live_flights(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Chosen staged columns (default: all) of the live flights, one row per id; the scan reads only what they need."""
    columns = columns or tuple(STAGED_NAMES)
    raw = raw_flights(spark, tables_dir).where(F.col("id").isNotNull())
    wanted = [F.expr(expr).alias(name) for name, expr in staging.STAGED_EXPRESSIONS if name in columns]
    deleted = changes.is_delete(F.col("isDelete"), F.col("operation"))
    rows = raw.select("id", F.struct("event_time", "ingestion_time").alias("__order"), deleted.alias("__deleted"), *wanted)
    return (changes.newest_per_key(rows, ["id"], [F.col("__order")], ["__deleted", *columns])
            .where(~F.col("__deleted")).select(*columns))


def flight_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each flight and when it was current."""
    return changes.version_history(raw_flights(spark, tables_dir))


def dim_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin (city, state) members numbered 1..n, NULLs last."""
    return dimensions.dim_origin(stage_flights(spark, tables_dir))


def dim_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination (city, state) members numbered 1..n, NULLs last."""
    return dimensions.dim_destination(stage_flights(spark, tables_dir))


def dim_flight_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(reason, cancelled, diverted) members numbered 1..n."""
    return dimensions.dim_flight_status(stage_flights(spark, tables_dir))


def build_fact(spark: SparkSession, staged: DataFrame, match_reason: bool = True,
               as_of: dt.date = FACT_AS_OF, keep_id: bool = False,
               dims: dict[str, DataFrame] | None = None) -> DataFrame:
    dims = dims or {name: dimensions.build_dimension(members, dimensions.DIMENSIONS[name])
                    for name, members in dimensions.members_once(staged).items()}
    return facts.fact_flights(
        staged, dimensions.dim_date(spark, as_of=as_of), dimensions.dim_time(spark),
        dims["dim_origin"], dims["dim_destination"], dims["dim_flight_status"],
        match_reason=match_reason, keep_id=keep_id)


def fact_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact over every raw row: ten dimension keys, airline, flight number, 13 measures."""
    return build_fact(spark, stage_flights(spark, tables_dir))


def fact_flights_status_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with status joined on the two flags only (cancelled rows fan out)."""
    return build_fact(spark, stage_flights(spark, tables_dir), match_reason=False)


# SQL (DuckDB dialect) stating what the jobs above return, used to test them, over the
# raw tables registered as views under their names.

def _staged_select(source: str, keep_id: bool = False) -> str:
    return f"""SELECT {'id, ' if keep_id else ''}
  CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL THEN
    CAST(make_date(CAST(year AS INTEGER), 1, 1) + to_months(CAST(month AS INTEGER) - 1)
         + to_days(CAST(day_of_month AS INTEGER) - 1) AS DATE) END AS flight_date,
  lower(op_unique_carrier) AS airline_code,
  CAST(round(op_carrier_fl_num) AS INTEGER) AS flight_number,
  lower(origin) AS origin_airport_code, lower(origin_city_name) AS origin_city,
  lower(origin_state_nm) AS origin_state, lower(dest) AS destination_airport_code,
  lower(dest_city_name) AS destination_city, lower(dest_state_nm) AS destination_state,
  CAST(round(crs_dep_time) AS INTEGER) AS scheduled_departure_time,
  CAST(round(dep_time) AS INTEGER) AS actual_departure_time,
  CAST(round(dep_delay) AS INTEGER) AS departure_delay,
  CAST(round(taxi_out) AS INTEGER) AS taxi_out_time,
  CAST(round(wheels_off) AS INTEGER) AS wheels_off_time,
  CAST(round(wheels_on) AS INTEGER) AS wheels_on_time,
  CAST(round(taxi_in) AS INTEGER) AS taxi_in_time,
  CAST(round(crs_arr_time) AS INTEGER) AS scheduled_arrival_time,
  CAST(round(arr_time) AS INTEGER) AS actual_arrival_time,
  CAST(round(arr_delay) AS INTEGER) AS arrival_delay,
  CASE WHEN cancelled = 0 THEN 'No' WHEN cancelled = 1 THEN 'Yes' END AS is_cancelled,
  CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
    WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security'
    ELSE 'still available' END AS cancellation_reason,
  CASE WHEN diverted = 0 THEN 'No' WHEN diverted = 1 THEN 'Yes' END AS is_diverted,
  CAST(round(crs_elapsed_time) AS INTEGER) AS scheduled_flight_duration,
  CAST(round(actual_elapsed_time) AS INTEGER) AS actual_flight_duration,
  CAST(air_time AS DOUBLE) AS air_time, CAST(distance AS DOUBLE) AS distance,
  CAST(carrier_delay AS INTEGER) AS carrier_delay, CAST(weather_delay AS INTEGER) AS weather_delay,
  CAST(nas_delay AS INTEGER) AS nas_delay, CAST(security_delay AS INTEGER) AS security_delay,
  CAST(late_aircraft_delay AS INTEGER) AS late_aircraft_delay,
  isDelete,
  CASE operation WHEN 'c' THEN 'Create' WHEN 'u' THEN 'Update' WHEN 'd' THEN 'Delete'
    WHEN 'r' THEN 'Snapshot' ELSE 'Unknown' END AS operation_type,
  epoch_ms(event_time) AT TIME ZONE 'UTC' AS event_time,
  ingestion_time AS ingestion_datetime
FROM {source}"""


LATEST_CHANGES_SQL = """SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC NULLS LAST,
                               ingestion_time DESC NULLS LAST) AS __rn
  FROM raw_flights WHERE id IS NOT NULL)
WHERE __rn = 1 AND NOT (coalesce(isDelete, false) OR coalesce(operation = 'd', false))"""

STAGE_FLIGHTS_SQL = _staged_select("raw_flights")

CDC_LATEST_SQL = f"""SELECT id, year, month, day_of_month, day_of_week, fl_date,
  op_unique_carrier, op_carrier_fl_num, origin, origin_city_name, origin_state_nm, dest,
  dest_city_name, dest_state_nm, crs_dep_time, dep_time, dep_delay, taxi_out, wheels_off,
  wheels_on, taxi_in, crs_arr_time, arr_time, arr_delay, cancelled, cancellation_code,
  diverted, crs_elapsed_time, actual_elapsed_time, air_time, distance, carrier_delay,
  weather_delay, nas_delay, security_delay, late_aircraft_delay, operation, event_time,
  ingestion_time
FROM ({LATEST_CHANGES_SQL})"""

LIVE_STAGED_SQL = _staged_select(f"({LATEST_CHANGES_SQL})")


def _member_sql(id_name: str, source_cols: list[str], names: list[str], order: list[str],
                staged: str = STAGE_FLIGHTS_SQL) -> str:
    sel = ", ".join(f"{s} AS {n}" for s, n in zip(source_cols, names))
    by = ", ".join(f"{n} ASC NULLS LAST" for n in order)
    return (f"SELECT CAST(row_number() OVER (ORDER BY {by}) AS INTEGER) AS {id_name}, "
            f"{', '.join(names)} FROM (SELECT DISTINCT {sel} FROM ({staged}))")


DIM_ORIGIN_SQL = _member_sql("origin_id", ["origin_city", "origin_state"], ["city", "state"],
                             ["city", "state"])
DIM_DESTINATION_SQL = _member_sql("destination_id", ["destination_city", "destination_state"],
                                  ["city", "state"], ["city", "state"])
DIM_FLIGHT_STATUS_SQL = _member_sql(
    "status_id", ["cancellation_reason", "is_cancelled", "is_diverted"],
    ["cancellation_reason", "is_cancelled", "is_diverted"],
    ["is_cancelled", "cancellation_reason", "is_diverted"])

DIM_DATE_KEYS_SQL = """SELECT CAST(d AS DATE) AS date_day, strftime(d, '%Y%m%d') AS date_id
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-01' + INTERVAL 1095 DAY, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) <= DATE '{as_of}'"""

DIM_TIME_KEYS_SQL = """SELECT CAST(m + 1 AS INTEGER) AS time_id,
  CAST((m // 60) * 100 + m % 60 AS INTEGER) AS hhmm FROM range(1440) t(m)"""


def _fact_sql(staged: str, match_reason: bool, as_of: str = "2025-12-31",
              keep_id: bool = False, dims: tuple[str, str, str] | None = None) -> str:
    o, d, s = dims or (DIM_ORIGIN_SQL, DIM_DESTINATION_SQL, DIM_FLIGHT_STATUS_SQL)
    reason = "AND st.cancellation_reason = s.cancellation_reason" if match_reason else ""
    return f"""WITH s AS ({staged}), dd AS ({DIM_DATE_KEYS_SQL.format(as_of=as_of)}),
  dt AS ({DIM_TIME_KEYS_SQL}), o AS ({o}), de AS ({d}), st AS ({s})
SELECT {'s.id, ' if keep_id else ''}dd.date_id,
  t1.time_id AS scheduled_departure_time_id, t2.time_id AS actual_departure_time_id,
  t3.time_id AS wheels_off_time_id, t4.time_id AS wheels_on_time_id,
  t5.time_id AS scheduled_arrival_time_id, t6.time_id AS actual_arrival_time_id,
  o.origin_id, de.destination_id, st.status_id, s.airline_code, s.flight_number,
  s.departure_delay, s.taxi_out_time, s.taxi_in_time, s.arrival_delay,
  s.scheduled_flight_duration, s.actual_flight_duration, s.air_time, s.distance,
  s.carrier_delay, s.weather_delay, s.nas_delay, s.security_delay, s.late_aircraft_delay
FROM s
LEFT JOIN dd ON s.flight_date = dd.date_day
LEFT JOIN dt t1 ON s.scheduled_departure_time = t1.hhmm
LEFT JOIN dt t2 ON s.actual_departure_time = t2.hhmm
LEFT JOIN dt t3 ON s.wheels_off_time = t3.hhmm
LEFT JOIN dt t4 ON s.wheels_on_time = t4.hhmm
LEFT JOIN dt t5 ON s.scheduled_arrival_time = t5.hhmm
LEFT JOIN dt t6 ON s.actual_arrival_time = t6.hhmm
LEFT JOIN o ON s.origin_city = o.city AND s.origin_state = o.state
LEFT JOIN de ON s.destination_city = de.city AND s.destination_state = de.state
LEFT JOIN st ON s.is_cancelled = st.is_cancelled AND s.is_diverted = st.is_diverted {reason}"""


FACT_FLIGHTS_SQL = _fact_sql(STAGE_FLIGHTS_SQL, match_reason=True)
FACT_FLIGHTS_STATUS_FANOUT_SQL = _fact_sql(STAGE_FLIGHTS_SQL, match_reason=False)

FLIGHT_VERSION_HISTORY_SQL = f"""WITH once AS (
  SELECT * FROM raw_flights WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY ingestion_time DESC NULLS LAST) = 1),
spans AS (SELECT *, lead(event_time) OVER w AS until,
    NOT (coalesce(isDelete, false) OR coalesce(operation = 'd', false)) AS alive
  FROM once WINDOW w AS (PARTITION BY id ORDER BY event_time NULLS FIRST))
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY event_time NULLS FIRST) AS INTEGER) AS version,
  make_timestamptz(event_time * 1000) AS valid_from, make_timestamptz(until * 1000) AS valid_to,
  {', '.join(FLIGHT_NAMES)}, operation
FROM spans WHERE alive"""
