"""Declared schemas of the flight record in its successive shapes.

Schemas are fixed and hand-declared; nothing is inferred.  The canonical
record is the landing shape: ``id`` + 35 flight columns + change metadata.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, DOUBLE, INT, STRING = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()
TIMESTAMP, BOOLEAN = T.TimestampType(), T.BooleanType()

# The 35 flight columns in file order, with the types of the landed change log.
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("year", LONG), ("month", LONG), ("day_of_month", LONG), ("day_of_week", LONG),
    ("fl_date", LONG),
    ("op_unique_carrier", STRING), ("op_carrier_fl_num", DOUBLE),
    ("origin", STRING), ("origin_city_name", STRING), ("origin_state_nm", STRING),
    ("dest", STRING), ("dest_city_name", STRING), ("dest_state_nm", STRING),
    ("crs_dep_time", LONG), ("dep_time", DOUBLE), ("dep_delay", DOUBLE),
    ("taxi_out", DOUBLE), ("wheels_off", DOUBLE), ("wheels_on", DOUBLE),
    ("taxi_in", DOUBLE), ("crs_arr_time", LONG), ("arr_time", DOUBLE),
    ("arr_delay", DOUBLE),
    ("cancelled", INT), ("cancellation_code", STRING), ("diverted", INT),
    ("crs_elapsed_time", DOUBLE), ("actual_elapsed_time", DOUBLE),
    ("air_time", DOUBLE), ("distance", DOUBLE),
    ("carrier_delay", INT), ("weather_delay", INT), ("nas_delay", INT),
    ("security_delay", INT), ("late_aircraft_delay", INT),
]
FLIGHT_NAMES = [name for name, _ in FLIGHT_COLUMNS]

# The 13 measures the raw warehouse table holds as decimal(10,2).
MEASURES = [
    "dep_delay", "taxi_out", "taxi_in", "arr_delay", "crs_elapsed_time",
    "actual_elapsed_time", "air_time", "distance", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

CHANGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("__deleted", STRING), ("__op", STRING), ("__source_ts_ms", LONG),
]

# Fields a change-capture payload must carry, exactly.
PAYLOAD_FIELDS: list[tuple[str, T.DataType]] = [("id", LONG)] + FLIGHT_COLUMNS + CHANGE_FIELDS
PAYLOAD_NAMES = [name for name, _ in PAYLOAD_FIELDS]

LANDED_COLUMNS: list[tuple[str, T.DataType]] = (
    [("id", LONG)] + FLIGHT_COLUMNS + [
        ("isDelete", T.BooleanType()), ("operation", STRING), ("event_time", LONG),
        ("ingestion_time", T.TimestampType()), ("failure_count", INT),
    ])
LANDED_NAMES = [name for name, _ in LANDED_COLUMNS]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


LANDED_SCHEMA = struct_of(LANDED_COLUMNS)
PAYLOAD_SCHEMA = struct_of(PAYLOAD_FIELDS)

RAW_TABLE_SCHEMA = struct_of([
    (n, T.DecimalType(10, 2) if n in MEASURES else t) for n, t in LANDED_COLUMNS])

# Messages as a Kafka-style source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", STRING), T.StructField("partition", INT),
    T.StructField("offset", LONG), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", INT),
])

# The flat feed of the live route job: its own types for the same 35 fields.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    (n, {
        "fl_date": STRING, "op_carrier_fl_num": STRING,
        "crs_dep_time": INT, "crs_arr_time": INT, "year": INT, "month": INT,
        "day_of_month": INT, "day_of_week": INT,
        "cancelled": DOUBLE, "diverted": DOUBLE, "carrier_delay": DOUBLE,
        "weather_delay": DOUBLE, "nas_delay": DOUBLE, "security_delay": DOUBLE,
        "late_aircraft_delay": DOUBLE,
    }.get(n, t)) for n, t in FLIGHT_COLUMNS
]

# Operational table shape (CSV import): fl_date is a timestamp at midnight.
OPERATIONAL_COLUMNS: list[tuple[str, T.DataType]] = [("id", LONG)] + [
    (n, T.TimestampNTZType() if n == "fl_date" else t) for n, t in FLIGHT_COLUMNS]
OPERATIONAL_NAMES = [n for n, _ in OPERATIONAL_COLUMNS]

STAGED_NAMES = [
    "flight_date", "airline_code", "flight_number", "origin_airport_code",
    "origin_city", "origin_state", "destination_airport_code", "destination_city",
    "destination_state", "scheduled_departure_time", "actual_departure_time",
    "departure_delay", "taxi_out_time", "wheels_off_time", "wheels_on_time",
    "taxi_in_time", "scheduled_arrival_time", "actual_arrival_time",
    "arrival_delay", "is_cancelled", "cancellation_reason", "is_diverted",
    "scheduled_flight_duration", "actual_flight_duration", "air_time",
    "distance", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay", "isDelete", "operation_type", "event_time",
    "ingestion_datetime",
]

FACT_NAMES = [
    "date_id", "scheduled_departure_time_id", "actual_departure_time_id",
    "wheels_off_time_id", "wheels_on_time_id", "scheduled_arrival_time_id",
    "actual_arrival_time_id", "origin_id", "destination_id", "status_id",
    "airline_code", "flight_number", "departure_delay", "taxi_out_time",
    "taxi_in_time", "arrival_delay", "scheduled_flight_duration",
    "actual_flight_duration", "air_time", "distance", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

def _fact_type(name: str) -> T.DataType:
    return STRING if name in ("date_id", "airline_code") else DOUBLE if name in ("air_time", "distance") else INT


FACT_COLUMNS: list[tuple[str, T.DataType]] = [(n, _fact_type(n)) for n in FACT_NAMES]

ROUTE_METRIC_NAMES = [
    "window_end", "origin", "dest", "route", "flight_count", "avg_delay",
    "cancellation_rate", "avg_taxi_out", "avg_taxi_in", "avg_air_time",
]
