"""Data-quality jobs on the raw change log, the fact and the orders table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..sources.tables import read_table
from .star import FACT_FLIGHTS_SQL, fact_flights
from .warehouse import NIGHTLY_NOW, TAXI_AND_CAUSES

# Accepted values of the landed log's flags and codes.
ACCEPTED_VALUES = {
    "cancelled": [0, 1],
    "diverted": [0, 1],
    "cancellation_code": ["A", "B", "C", "D"],
    "operation": ["r", "c", "u", "d"],
}


def freshness_check(spark: SparkSession, tables_dir: str, now: dt.datetime = NIGHTLY_NOW,
                    warn_after: dt.timedelta = dt.timedelta(hours=4),
                    error_after: dt.timedelta = dt.timedelta(days=9)) -> DataFrame:
    """Age of the newest raw ingestion time: pass, warn after 4 h, error after 9 days."""
    raw = read_table(spark, tables_dir, "raw_flights")
    return quality.check_freshness(raw, "ingestion_time", now, warn_after, error_after)


def non_negative_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative counts of the fact's two taxi times and five cause delays (only > 0)."""
    return quality.check_non_negative(fact_flights(spark, tables_dir), TAXI_AND_CAUSES)


def negative_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose total amount is negative."""
    orders = read_table(spark, tables_dir, "orders")
    return quality.check_rows(orders, F.col("o_totalprice") < 0)


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, event_time) pairs of the landed log that occur on more than one row."""
    raw = read_table(spark, tables_dir, "raw_flights").where(F.col("id").isNotNull())
    return quality.check_unique(raw.select("id", "event_time"), ["id", "event_time"])


def accepted_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending flag, code and operation values of the landed log."""
    raw = read_table(spark, tables_dir, "raw_flights")
    return quality.check_accepted_values(raw, ACCEPTED_VALUES)


# The checks stated in SQL (DuckDB dialect), used to test the jobs.
FRESHNESS_CHECK_SQL = """WITH m AS (SELECT max(ingestion_time) AS max_loaded_at FROM raw_flights),
a AS (SELECT max_loaded_at,
  epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max_loaded_at) AS us FROM m)
SELECT max_loaded_at, CAST(floor(us / 1000000) AS BIGINT) AS age_seconds,
  CASE WHEN max_loaded_at IS NULL OR us > CAST(9 AS BIGINT) * 86400 * 1000000 THEN 'error'
       WHEN us > CAST(4 AS BIGINT) * 3600 * 1000000 THEN 'warn' ELSE 'pass' END AS status FROM a"""

NON_NEGATIVE_CHECK_SQL = f"""WITH f AS ({FACT_FLIGHTS_SQL}),
c AS (SELECT count(*) FILTER (WHERE taxi_out_time < 0) AS taxi_out_time,
  count(*) FILTER (WHERE taxi_in_time < 0) AS taxi_in_time,
  count(*) FILTER (WHERE carrier_delay < 0) AS carrier_delay,
  count(*) FILTER (WHERE weather_delay < 0) AS weather_delay,
  count(*) FILTER (WHERE nas_delay < 0) AS nas_delay,
  count(*) FILTER (WHERE security_delay < 0) AS security_delay,
  count(*) FILTER (WHERE late_aircraft_delay < 0) AS late_aircraft_delay FROM f)
SELECT column_name, CAST(records AS BIGINT) AS records FROM c
UNPIVOT (records FOR column_name IN (taxi_out_time, taxi_in_time, carrier_delay,
  weather_delay, nas_delay, security_delay, late_aircraft_delay)) WHERE records > 0"""

NEGATIVE_ORDER_TOTALS_SQL = "SELECT * FROM orders WHERE o_totalprice < 0"

UNIQUE_KEY_CHECK_SQL = """SELECT id, event_time, count(*) AS occurrences FROM raw_flights
WHERE id IS NOT NULL GROUP BY id, event_time HAVING count(*) > 1"""

ACCEPTED_VALUES_CHECK_SQL = """SELECT column_name, value, count(*) AS occurrences FROM (
  SELECT 'cancelled' AS column_name, CAST(cancelled AS VARCHAR) AS value FROM raw_flights
    WHERE cancelled IS NOT NULL AND cancelled NOT IN (0, 1)
  UNION ALL SELECT 'diverted', CAST(diverted AS VARCHAR) FROM raw_flights
    WHERE diverted IS NOT NULL AND diverted NOT IN (0, 1)
  UNION ALL SELECT 'cancellation_code', cancellation_code FROM raw_flights
    WHERE cancellation_code IS NOT NULL AND cancellation_code NOT IN ('A', 'B', 'C', 'D')
  UNION ALL SELECT 'operation', operation FROM raw_flights
    WHERE operation IS NOT NULL AND operation NOT IN ('r', 'c', 'u', 'd'))
GROUP BY column_name, value"""
