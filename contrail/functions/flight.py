"""Scalar column expressions for decoding and labelling flight records.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation codes and their labels.
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "National Air System", "D": "Security"}
UNKNOWN_REASON = "still available"

# Change operation codes and their labels.
OPERATION_LABELS = {"c": "Create", "u": "Update", "d": "Delete", "r": "Snapshot"}
UNKNOWN_OPERATION = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode lower case; blanks are kept."""
    return F.lower(_col(c))


def yes_no(c: Column | str) -> Column:
    """0 -> 'No', 1 -> 'Yes', anything else -> NULL."""
    c = _col(c)
    return F.when(c == 0, F.lit("No")).when(c == 1, F.lit("Yes"))


def _label(c: Column, mapping: dict[str, str], default: str) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr.otherwise(F.lit(default))


def cancellation_reason(c: Column | str) -> Column:
    """A-D to their reason; anything else, NULL included, is 'still available'."""
    return _label(_col(c), CANCELLATION_REASONS, UNKNOWN_REASON)


def operation_label(c: Column | str) -> Column:
    """Change operation code to its label; anything else is 'Unknown'."""
    return _label(_col(c), OPERATION_LABELS, UNKNOWN_OPERATION)


def round_to_int(c: Column | str) -> Column:
    """Round half away from zero, then to int (a bare cast would truncate)."""
    return F.round(_col(c)).cast("int")


def date_from_parts(y: Column | str, m: Column | str, d: Column | str) -> Column:
    """Calendar date; out-of-range months and days roll over, NULL part gives NULL."""
    y, m, d = (_col(x).cast("int") for x in (y, m, d))
    first = F.make_date(y, F.lit(1), F.lit(1))
    return F.date_add(F.add_months(first, m - 1), d - 1)


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to an instant, keeping the fraction."""
    return F.timestamp_millis(_col(c))


def date_keys(d: Column | str) -> tuple[Column, Column]:
    """(``date_id`` as 'yyyyMMdd' text, ISO 'yyyy-MM-dd' text)."""
    d = _col(d)
    return F.date_format(d, "yyyyMMdd"), F.date_format(d, "yyyy-MM-dd")


def day_of_week_sunday0(d: Column | str) -> Column:
    """Day of week with 0 = Sunday ... 6 = Saturday."""
    return F.dayofweek(_col(d)) - 1


def quarter_label(d: Column | str) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def minute_to_hhmm(m: Column | str) -> tuple[Column, Column, Column]:
    """Minute of day to (hour, minute, hour * 100 + minute)."""
    m = _col(m)
    hour = F.floor(m / 60).cast("int")
    minute = (m % 60).cast("int")
    return hour, minute, (hour * 100 + minute).cast("int")


def time_period(hour: Column | str) -> Column:
    """Label of the part of day an hour belongs to."""
    h = _col(hour)
    return (F.when(h == 0, "Midnight").when((h >= 1) & (h <= 11), "Morning")
            .when(h == 12, "Noon").when((h >= 13) & (h <= 17), "Afternoon")
            .when((h >= 18) & (h <= 20), "Evening").otherwise("Night"))


def route_key(origin: Column | str, dest: Column | str) -> Column:
    """'ORIG-DEST', directional; NULL if either side is NULL."""
    return F.concat(_col(origin), F.lit("-"), _col(dest))


def parse_event_time(s: Column | str) -> Column:
    """'yyyy-MM-dd' text to the instant of its midnight; bad text gives NULL."""
    return F.try_to_timestamp(_col(s), F.lit("yyyy-MM-dd"))


def row_to_json(*cols: str) -> Column:
    """The row (or the named columns) as JSON text; NULL fields are omitted."""
    return F.to_json(F.struct(*(cols or ("*",))))


def parse_flag(c: Column | str) -> Column:
    """Exactly 'true' or 'false' to boolean; anything else gives NULL."""
    c = _col(c)
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))
