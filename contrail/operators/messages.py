"""Change-capture messages: validation, dead letters, drift and tombstones.

Every message of the flight topic is exactly one of:

* landed     - a JSON envelope whose payload has exactly the declared fields,
  each null or of its declared type;
* dead       - any other non-NULL value, with the first failing reason
  (``malformed``, ``no_payload``, ``drift``, ``type``);
* tombstone  - a NULL value (the marker that follows a delete).

Classification looks at one message at a time (a narrow projection), so it
runs in the same stage as the scan, batch or streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flight as X
from .pinning import pin
from ..schemas import FLIGHT_NAMES, PAYLOAD_FIELDS, PAYLOAD_NAMES, PAYLOAD_SCHEMA

FLIGHT_TOPIC = "opsdb-cdc.OPS.flights"
MAX_FAILURES = 3

LANDED, DEAD, TOMBSTONE = "landed", "dead", "tombstone"



def value_text(value: Column) -> Column:
    """Message bytes as text, invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _declared() -> Column:
    return F.array(*[F.lit(n) for n in sorted(PAYLOAD_NAMES)])


# JSON kinds (as ``schema_of_variant`` names them) accepted for each declared type.
_KINDS = {"bigint": "BIGINT", "int": "BIGINT", "double": r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)",
          "string": "STRING"}
_INT_RANGE = (-(2 ** 31), 2 ** 31 - 1)


def payload_shape_pattern() -> str:
    """Regex the payload's ``schema_of_variant`` text must match when every
    declared field is present and null or of its type (keys sort by code point)."""
    parts = [f"{name}: (?:{_KINDS[dtype.simpleString()]}|VOID)"
             for name, dtype in sorted(PAYLOAD_FIELDS, key=lambda f: f[0])]
    return "^OBJECT<" + ", ".join(parts) + ">$"


def classify(msgs: DataFrame) -> DataFrame:
    """Add ``kind``, ``reason``, ``value_text`` and the parsed envelope.

    One parse per message; the type check is a single regular-expression
    match on the payload's variant schema plus a range test of the int
    fields, which keeps the generated code small.
    """
    raw = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(raw)
    env = F.try_variant_get(F.try_parse_json(raw), "$", "struct<payload: variant>")
    parsed = pin(msgs, __env=F.when(utf8, env), __utf8=utf8)
    payload = F.col("__env")["payload"]
    keys = F.map_keys(F.try_variant_get(payload, "$", "map<string,variant>"))
    declared = _declared()
    drift = (F.size(F.array_except(F.col("__keys"), declared))
             + F.size(F.array_except(declared, F.col("__keys")))) > 0
    shape_ok = F.schema_of_variant(payload).rlike(payload_shape_pattern())
    in_range = F.lit(True)
    for name, dtype in PAYLOAD_FIELDS:
        if dtype.simpleString() == "int":
            v = F.try_variant_get(payload, f"$.{name}", "bigint")
            in_range = in_range & F.coalesce(v.between(*_INT_RANGE), F.lit(True))
    with_keys = pin(parsed, __keys=keys)
    reason = (F.when(F.col("value").isNull(), F.lit(None))
              .when(~F.col("__utf8") | F.col("__env").isNull(), F.lit("malformed"))
              .when(F.col("__keys").isNull(), F.lit("no_payload"))
              .when(drift, F.lit("drift"))
              .when(~(shape_ok & in_range), F.lit("type")))
    judged = pin(with_keys, reason=reason)
    return (judged.withColumn("kind", F.when(F.col("value").isNull(), F.lit(TOMBSTONE))
                              .when(F.col("reason").isNull(), F.lit(LANDED))
                              .otherwise(F.lit(DEAD)))
            .withColumn("value_text", value_text(F.col("value"))))


def flight_messages(msgs: DataFrame, topic: str = FLIGHT_TOPIC) -> DataFrame:
    return msgs.where(F.col("topic") == topic)


def payload_struct() -> Column:
    """The typed payload of a landed message (``id``, 35 columns, change fields)."""
    return F.try_variant_get(F.col("__env")["payload"], "$", PAYLOAD_SCHEMA.simpleString())


def landed_columns(payload: str, ingestion_time: Column | None = None) -> list[Column]:
    """The landed change-log shape of a typed payload."""
    ts = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return [F.col(f"{payload}.id").alias("id"), *[F.col(f"{payload}.{n}").alias(n) for n in FLIGHT_NAMES],
            X.parse_flag(F.col(f"{payload}.__deleted")).alias("isDelete"),
            F.col(f"{payload}.__op").alias("operation"), F.col(f"{payload}.__source_ts_ms").alias("event_time"),
            ts.alias("ingestion_time"), F.lit(0).cast("int").alias("failure_count")]


def landed_rows(classified: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """The landed change-log shape for messages classified as landed."""
    return (classified.where(F.col("kind") == LANDED).withColumn("__p", payload_struct())
            .select(*landed_columns("__p", ingestion_time)))


def payload_rows(classified: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Landed messages as their payload fields, with chosen message columns kept."""
    return (classified.where(F.col("kind") == LANDED)
            .select(*extra, payload_struct().alias("__p"))
            .select(*extra, "__p.*"))


def dead_letters(classified: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Rejected messages with their raw text and reason.

    Parsing is deterministic, so one failure already reaches ``max_failures``.
    """
    return (classified.where(F.col("kind") == DEAD)
            .select("partition", "offset", F.col("value_text").alias("value"), "reason",
                    F.lit(max_failures).cast("int").alias("failure_count")))


def tolerant(letters: DataFrame) -> DataFrame:
    """Read dead letters again, field by field: adds ``readable`` and the typed payload ``__p``.

    A drifted message is readable if it says what changed when (id, operation
    and source time) and every declared field that it has is null or of its
    declared type.  Undeclared fields are left out, missing ones are NULL.
    """
    payload = F.try_variant_get(F.try_parse_json("value"), "$.payload", "variant")
    read = pin(letters, __payload=F.when(F.col("reason") == "drift", payload))
    kinds = F.create_map(*[F.lit(part) for name, dtype in PAYLOAD_FIELDS
                           for part in (name, f"^({_KINDS[dtype.simpleString()]}|VOID)$")])
    ints = [name for name, dtype in PAYLOAD_FIELDS if dtype.simpleString() == "int"]

    def typed(field: Column) -> Column:
        wanted, kind = F.try_element_at(kinds, field["key"]), F.schema_of_variant(field["value"])
        in_range = ~field["key"].isin(ints) | (kind == "VOID") | F.try_variant_get(field["value"], "$", "int").isNotNull()
        return wanted.isNull() | (F.regexp_like(kind, wanted) & in_range)
    fields = F.map_entries(F.try_variant_get("__payload", "$", "map<string,variant>"))
    read = pin(read, __typed=F.forall(fields, typed),
               __p=F.try_variant_get("__payload", "$", PAYLOAD_SCHEMA.simpleString()))
    known = F.col("__p.id").isNotNull() & F.col("__p.__op").isNotNull() & F.col("__p.__source_ts_ms").isNotNull()
    return read.withColumn("readable", F.coalesce(F.col("__typed") & known, F.lit(False)))


def recovered_rows(judged: DataFrame) -> DataFrame:
    """The readable dead letters in the landed shape, with the partition and offset they came from."""
    return judged.where("readable").select("partition", "offset", *landed_columns("__p"))


def schema_drift(classified: DataFrame) -> DataFrame:
    """Messages whose payload field names differ from the declared set."""
    keys, declared = F.col("__keys"), _declared()
    return (classified.where(F.col("__keys").isNotNull())
            .select("partition", "offset",
                    F.array_sort(F.array_except(keys, declared)).alias("added"),
                    F.array_sort(F.array_except(declared, keys)).alias("missing"))
            .where((F.size("added") > 0) | (F.size("missing") > 0)))


def tombstones(classified: DataFrame) -> DataFrame:
    """NULL-valued messages, and whether the previous message of their key was a delete.

    The previous message is found per (partition, key) by offset; only the
    ``kind``/op flag of each message travels through the window.
    """
    is_delete = (F.col("kind") == LANDED) & (
        F.try_variant_get(F.col("__env")["payload"], "$.__op", "string") == "d")
    w = Window.partitionBy("partition", "key").orderBy("offset")
    key_id = F.try_variant_get(F.try_parse_json(F.col("key").cast("string")), "$.payload.id",
                               "bigint")
    return (classified.select("partition", "offset", "key", "timestamp", "kind",
                              is_delete.alias("__is_delete"))
            .withColumn("__prev_delete", F.lag("__is_delete").over(w))
            .where(F.col("kind") == TOMBSTONE)
            .select("partition", "offset", key_id.alias("id"), "timestamp",
                    F.coalesce(F.col("__prev_delete"), F.lit(False)).alias("follows_delete")))


def topic_routing(msgs: DataFrame, prefix: str = "opsdb-cdc", database_pattern: str = "OPS",
                  table_pattern: str = r"OPS\.flights|OPS\.crew_shifts") -> DataFrame:
    """Messages of included databases and tables, topic split into its parts.

    Patterns are regular expressions that must match the whole name.
    """
    parts = F.split(F.col("topic"), r"\.", -1)
    first, db, table = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    keep = ((F.size(parts) == 3) & (first == prefix)
            & db.rlike(f"^(?:{database_pattern})$")
            & F.concat(db, F.lit("."), table).rlike(f"^(?:{table_pattern})$"))
    return msgs.where(keep).select("topic", db.alias("database"), table.alias("table_name"),
                                   "partition", "offset")


def unwrap(events: DataFrame) -> DataFrame:
    """Before/after change events to flat records.

    Creates, snapshots and updates give their after image with ``__deleted``
    'false'; deletes give their before image with 'true'.
    """
    is_d = F.col("op") == "d"
    image = F.when(is_d, F.col("before")).otherwise(F.col("after"))
    return (events.select(image.alias("__img"), "op", F.col("source.ts_ms").alias("__ts"))
            .select(*[F.col(f"__img.{n}").alias(n) for n in ["id"] + FLIGHT_NAMES],
                    F.when(is_d, F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
                    F.col("op").alias("__op"), F.col("__ts").alias("__source_ts_ms")))


def snapshot_changes(table: DataFrame, ts_ms: int) -> DataFrame:
    """Every operational row as a snapshot change (op 'r')."""
    fl_ms = (F.unix_date(F.to_date(F.col("fl_date"))).cast("long") * F.lit(86_400_000))
    return table.select(
        "id", *[fl_ms.alias(n) if n == "fl_date" else F.col(n) for n in FLIGHT_NAMES],
        F.lit("false").alias("__deleted"), F.lit("r").alias("__op"),
        F.lit(ts_ms).cast("long").alias("__source_ts_ms"))
