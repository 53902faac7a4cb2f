"""Staging: rename, cast and decode landed change rows into 35 staged columns.

One narrow projection; no filter and no deduplication, so each input row gives
exactly one output row.  Works on the landed log (doubles) and on the raw
warehouse table (decimal measures) alike, because every output is cast.

The projection is kept as Spark SQL expression text so the same definition
serves the DataFrame job and the published catalog view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.flight import (CANCELLATION_REASONS, OPERATION_LABELS, UNKNOWN_OPERATION,
                                UNKNOWN_REASON)
from ..schemas import STAGED_NAMES


def _case(column: str, mapping: dict[str, str], default: str) -> str:
    arms = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in mapping.items())
    return f"CASE {column} {arms} ELSE '{default}' END"


def _yes_no(column: str) -> str:
    return f"CASE WHEN {column} = 0 THEN 'No' WHEN {column} = 1 THEN 'Yes' END"


def _int(column: str) -> str:
    return f"CAST(round({column}) AS INT)"


# (staged name, Spark SQL expression over the landed columns), in staged order.
STAGED_EXPRESSIONS: list[tuple[str, str]] = [
    ("flight_date", "date_add(add_months(make_date(CAST(year AS INT), 1, 1), "
                    "CAST(month AS INT) - 1), CAST(day_of_month AS INT) - 1)"),
    ("airline_code", "lower(op_unique_carrier)"),
    ("flight_number", _int("op_carrier_fl_num")),
    ("origin_airport_code", "lower(origin)"),
    ("origin_city", "lower(origin_city_name)"),
    ("origin_state", "lower(origin_state_nm)"),
    ("destination_airport_code", "lower(dest)"),
    ("destination_city", "lower(dest_city_name)"),
    ("destination_state", "lower(dest_state_nm)"),
    ("scheduled_departure_time", _int("crs_dep_time")),
    ("actual_departure_time", _int("dep_time")),
    ("departure_delay", _int("dep_delay")),
    ("taxi_out_time", _int("taxi_out")),
    ("wheels_off_time", _int("wheels_off")),
    ("wheels_on_time", _int("wheels_on")),
    ("taxi_in_time", _int("taxi_in")),
    ("scheduled_arrival_time", _int("crs_arr_time")),
    ("actual_arrival_time", _int("arr_time")),
    ("arrival_delay", _int("arr_delay")),
    ("is_cancelled", _yes_no("cancelled")),
    ("cancellation_reason", _case("cancellation_code", CANCELLATION_REASONS, UNKNOWN_REASON)),
    ("is_diverted", _yes_no("diverted")),
    ("scheduled_flight_duration", _int("crs_elapsed_time")),
    ("actual_flight_duration", _int("actual_elapsed_time")),
    ("air_time", "CAST(air_time AS DOUBLE)"),
    ("distance", "CAST(distance AS DOUBLE)"),
    ("carrier_delay", "CAST(carrier_delay AS INT)"),
    ("weather_delay", "CAST(weather_delay AS INT)"),
    ("nas_delay", "CAST(nas_delay AS INT)"),
    ("security_delay", "CAST(security_delay AS INT)"),
    ("late_aircraft_delay", "CAST(late_aircraft_delay AS INT)"),
    ("isDelete", "CAST(isDelete AS BOOLEAN)"),
    ("operation_type", _case("operation", OPERATION_LABELS, UNKNOWN_OPERATION)),
    ("event_time", "timestamp_millis(event_time)"),
    ("ingestion_datetime", "CAST(ingestion_time AS TIMESTAMP)"),
]
assert [n for n, _ in STAGED_EXPRESSIONS] == STAGED_NAMES


def staged_select_sql(source: str, keep_id: bool = False) -> str:
    """``SELECT`` text of the staging projection over a table or view name."""
    cols = (["CAST(id AS BIGINT) AS id"] if keep_id else []) + [
        f"{expr} AS {name}" for name, expr in STAGED_EXPRESSIONS]
    return "SELECT " + ",\n  ".join(cols) + f"\nFROM {source}"


def stage_flights(df: DataFrame, keep_id: bool = False) -> DataFrame:
    """The staged flight rows; ``keep_id`` carries the operational ``id`` first."""
    cols = [F.expr(expr).alias(name) for name, expr in STAGED_EXPRESSIONS]
    if keep_id:
        cols = [F.col("id").cast("long").alias("id")] + cols
    return df.select(*cols)
