"""The nightly warehouse job and its parts.

A warehouse is a folder with:

* ``raw_flights/``  - the raw table, fed once per landed file by a file stream
  (``availableNow``) whose checkpoint remembers copied files;
* ``dims/<name>/``  - append-only dimensions: derived ones with stable surrogate
  ids, and the generated calendar and clock;
* ``fact_flights/`` - the fact: every merge adds the flights whose newest change
  it brought, deletes included, and readers take the newest row of each id;
* ``quality/``      - one recorded quality report per run time; a rerun replaces its verdicts.

Order of a run: copy new files, freshness gate, publish staging, merge the new
raw rows into dimensions and fact, run the checks.  The merge reads the raw
table as a stream, whose checkpoint remembers what was merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import changes, dashboards, dimensions, facts, quality, staging
from ..schemas import (BOOLEAN, FACT_COLUMNS, FACT_NAMES, FLIGHT_NAMES, LANDED_SCHEMA, LONG, RAW_TABLE_SCHEMA,
                       TIMESTAMP, struct_of)
from ..session import new_work_dir
from ..sources import files
from ..sources.batches import newest_rows, query_id, read_batches, write_batch
from ..sources.messages import ANY_AGE
from ..sources.tables import table_files

NIGHTLY_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)
FACT_ORDER = ("event_time", "ingestion_datetime")
TAXI_AND_CAUSES = ["taxi_out_time", "taxi_in_time", "carrier_delay", "weather_delay",
                   "nas_delay", "security_delay", "late_aircraft_delay"]
TIME_KEYS = [key for _, key in facts.TIME_ROLES]
CHECKED_COLUMNS = ["date_id", *TIME_KEYS, "origin_id", "destination_id", "status_id", *TAXI_AND_CAUSES]
#: A stored fact row: the fact, what decides between changes of one id, and whether the newest is a delete.
FACT_SCHEMA = struct_of([("id", LONG), *FACT_COLUMNS, *[(n, TIMESTAMP) for n in FACT_ORDER], ("deleted", BOOLEAN)])


class FreshnessError(RuntimeError):
    """The raw table is too old (or empty) to build from."""


# ---------------------------------------------------------------- raw copy

def to_raw_types(df: DataFrame) -> DataFrame:
    """Columns by name (case ignored upstream), cast to the raw table's types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in RAW_TABLE_SCHEMA.fields:
        src = present.get(f.name.lower())
        c = F.col(src) if src else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def copy_new_files(spark: SparkSession, landing_dir: str, raw_path: str, checkpoint: str,
                   glob: str = "*.parquet") -> None:
    """Append every not-yet-copied ``glob`` file of ``landing_dir`` to the raw table.

    The file source matches Parquet columns to the landing schema without
    regard to case, drops extra columns and fills missing ones with NULL; its
    checkpoint records each copied file, so a file is copied once ever.
    """
    stream = (spark.readStream.format("parquet").schema(LANDED_SCHEMA)
              .option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE).load(landing_dir))
    query = (to_raw_types(stream).writeStream.format("parquet")
             .option("path", raw_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    if not files.exists(spark, f"{raw_path}/_spark_metadata"):
        return spark.createDataFrame([], RAW_TABLE_SCHEMA)
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(raw_path)


# ---------------------------------------------------------------- dimensions

def merge_dimension(spark: SparkSession, path: str, staged: DataFrame, spec: dict) -> DataFrame:
    """Append new members after the current maximum id; return the whole dimension."""
    existing = spark.read.parquet(path) if files.exists(spark, f"{path}/_SUCCESS") else None
    new = dimensions.refresh_dimension(existing, staged, spec)
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def store_generated(spark: SparkSession, path: str, rows: DataFrame, key: str) -> DataFrame:
    """Append the generated members that ``path`` lacks; return the whole dimension."""
    if files.exists(spark, f"{path}/_SUCCESS"):
        rows = rows.join(spark.read.parquet(path), key, "left_anti")
    rows.coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- fact

def newer_changes(spark: SparkSession, fact_path: str, changed: DataFrame, path: str) -> DataFrame:
    """Of ``changed`` (one change per id), those newer than what the fact holds of their id.

    Only the touched ids are looked up, by their times alone.  A delete stays
    in the fact as a row, so an older change that arrives later never revives
    the id.  The result is stored in ``path``, unless the fact is empty: then
    all of ``changed`` is new and is returned as it is.
    """
    stored = read_batches(spark, fact_path, FACT_SCHEMA)
    if stored.isEmpty():
        return changed
    times = F.struct(F.timestamp_millis("event_time"), "ingestion_time")
    known = (stored.select("id", *FACT_ORDER)
             .join(changed.select("id"), "id", "left_semi")
             .groupBy("id").agg(F.max(F.struct(*FACT_ORDER)).alias("known")))
    (changed.join(known, "id", "left").where(F.col("known").isNull() | (times > F.col("known"))).drop("known")
     .write.parquet(path))
    return spark.read.parquet(path)


def stage_changes(changed: DataFrame) -> DataFrame:
    """The staged rows of ``changed`` with a mark for deletes, of which only id and times are left.

    So flights and deletes reach the fact in one scan, and whatever a deleted
    flight held is neither cast nor stored.
    """
    dead = changes.is_delete(F.col("isDelete"), F.col("operation"))
    emptied = changed.withColumns({n: F.when(~dead, F.col(n)) for n in FLIGHT_NAMES} | {"isDelete": dead})
    return staging.stage_flights(emptied, keep_id=True).withColumnRenamed("isDelete", "deleted")


def read_fact(spark: SparkSession, fact_path: str, columns: list[str] = FACT_NAMES) -> DataFrame:
    """The stored fact: id and ``columns``, by default all 25, of every live flight.

    The newest row of an id is found by a shuffle, which takes along only what is read here.
    """
    schema = StructType([FACT_SCHEMA[n] for n in ("id", *columns, *FACT_ORDER, "deleted")])
    newest = newest_rows(spark, fact_path, schema, ["id"], FACT_ORDER)
    return newest.where(~F.col("deleted")).select("id", *columns)


# ---------------------------------------------------------------- checks

def relationship_checks(fact: DataFrame, dims: dict[str, DataFrame]) -> list[tuple]:
    # (fact column, parent, parent key, parent has a fixed size bound)
    return ([("date_id", dims["dim_date"], "date_id", True)]
            + [(k, dims["dim_time"], "time_id", True) for k in TIME_KEYS]
            + [("origin_id", dims["dim_origin"], "origin_id", False),
               ("destination_id", dims["dim_destination"], "destination_id", False),
               ("status_id", dims["dim_flight_status"], "status_id", True)])


def check_star_relationships(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    return quality.check_relationships(fact, relationship_checks(fact, dims))


def star_quality_report(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The 17 generic checks: ten relationships, seven non-negative measures."""
    return quality.quality_report(fact, relationship_checks(fact, dims), TAXI_AND_CAUSES)


# ---------------------------------------------------------------- publishing

def schema_name(configured: str | None, default: str) -> str:
    """A configured schema is used as given after trimming; never prefixed."""
    return configured.strip() if configured and configured.strip() else default


def _ensure_schemas(spark: SparkSession, root: str, names: set[str]) -> None:
    for db in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root}/catalog/{db}.db'")


def publish_staging_view_at(spark: SparkSession, root: str, raw_path: str,
                         staging_schema: str | None = "staging",
                         default_schema: str = "default") -> tuple[str, str, str]:
    """Register the staging view over the raw table's folder.

    The view names the folder itself, so each query lists its files anew and
    sees what was copied since.  No table of the catalog is touched.
    """
    stg_db = schema_name(staging_schema, default_schema)
    _ensure_schemas(spark, root, {stg_db})
    spark.sql(f"CREATE OR REPLACE VIEW `{stg_db}`.stg_flight_status AS "
              + staging.staged_select_sql(f"parquet.`{raw_path}`"))
    return (stg_db, "stg_flight_status", "view")


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   mart_schema: str | None = "mart_flight",
                   default_schema: str = "default") -> list[tuple[str, str, str]]:
    """Write each table under ``root`` and register it in its schema.

    A table that was published before is pointed to the new files.  One that
    holds its own data is not ours: publishing fails and leaves it as it is.
    """
    mart_db = schema_name(mart_schema, default_schema)
    _ensure_schemas(spark, root, {mart_db})
    published = []
    for name, df in tables.items():
        path = f"{root}/mart/{name}"
        df.write.mode("errorifexists").parquet(path)
        table = f"`{mart_db}`.`{name}`"
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        elif spark.catalog.getTable(table).tableType == "EXTERNAL":
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            raise ValueError(f"{mart_db}.{name} exists and was not published from here")
        published.append((mart_db, name, "table"))
    return published


# ---------------------------------------------------------------- the nightly run

class Warehouse:
    """Folder layout of one warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.raw_path = f"{self.root}/raw_flights"
        self.raw_checkpoint = f"{self.root}/_checkpoints/raw_copy"
        self.merge_checkpoint = f"{self.root}/_checkpoints/merge"
        self.fact_path = f"{self.root}/fact_flights"
        self.quality_path = f"{self.root}/quality"

    def dim_path(self, name: str) -> str:
        return f"{self.root}/dims/{name}"

    def dims(self) -> dict[str, DataFrame]:
        """The stored dimensions."""
        return {name: self.spark.read.parquet(self.dim_path(name))
                for name in [*dimensions.DIMENSIONS, "dim_date", "dim_time"]}

    def fact(self, columns: list[str] = FACT_NAMES) -> DataFrame:
        return read_fact(self.spark, self.fact_path, columns)


def merge_changes(wh: Warehouse, raw: DataFrame, as_of: dt.date, batch: int, writer: str = "merge") -> None:
    """Merge raw change rows into the star, as batch number ``batch``.

    The rows are reduced to the newest change of each id, so no id is merged
    twice.  Of what is newer than the stored fact, new members go to the
    dimensions, then the flights to the fact.  Repeating a batch, or merging
    rows again, changes nothing.
    """
    spark = wh.spark
    folder = new_work_dir(spark, "merge")
    changes.latest_changes(raw, keep_deleted=True).write.parquet(f"{folder}/changed")
    newer = newer_changes(spark, wh.fact_path, spark.read.parquet(f"{folder}/changed"), f"{folder}/newer")
    staged = stage_changes(newer)
    dims = {name: merge_dimension(spark, wh.dim_path(name), members, dimensions.DIMENSIONS[name])
            for name, members in dimensions.members_once(staged.where(~F.col("deleted"))).items()}
    dates = store_generated(spark, wh.dim_path("dim_date"), dimensions.dim_date(spark, as_of=as_of), "date_day")
    times = store_generated(spark, wh.dim_path("dim_time"), dimensions.dim_time(spark), "time_id")
    rows = facts.fact_flights(staged, dates.where(F.col("date_day") <= F.lit(as_of)), times, dims["dim_origin"],
                              dims["dim_destination"], dims["dim_flight_status"], keep_id=True,
                              carry=(*FACT_ORDER, "deleted"))
    write_batch(rows, wh.fact_path, batch, writer)


def merge_new_rows(wh: Warehouse, as_of: dt.date) -> None:
    """Merge the raw rows that were copied since the last merge, whenever they happened."""
    if not files.exists(wh.spark, f"{wh.raw_path}/_spark_metadata"):
        return

    def merge(batch: DataFrame, number: int) -> None:
        merge_changes(wh, batch, as_of, number, query_id(batch))
    query = (wh.spark.readStream.schema(RAW_TABLE_SCHEMA).option("maxFileAge", ANY_AGE).parquet(wh.raw_path)
             .writeStream.foreachBatch(merge).option("checkpointLocation", wh.merge_checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def nightly_run(wh: Warehouse, landing_dir: str, glob: str, now: dt.datetime,
                warn_after: dt.timedelta = dt.timedelta(hours=4), error_after: dt.timedelta = dt.timedelta(days=9),
                staging_schema: str | None = "staging") -> str:
    """One nightly run; returns the freshness status.

    Raises FreshnessError before any model when data is stale.  Without
    ``staging_schema`` the staging view is not published.
    """
    spark = wh.spark
    copy_new_files(spark, landing_dir, wh.raw_path, wh.raw_checkpoint, glob)
    raw = read_raw(spark, wh.raw_path)
    fresh = quality.check_freshness(raw, "ingestion_time", now, warn_after, error_after).first()
    if fresh["status"] == quality.ERROR:
        raise FreshnessError(f"raw table last loaded at {fresh['max_loaded_at']}")
    if staging_schema:
        publish_staging_view_at(spark, wh.root, wh.raw_path, staging_schema)
    merge_new_rows(wh, now.date())
    (star_quality_report(wh.fact(CHECKED_COLUMNS), wh.dims()).withColumn("run_at", F.lit(now.strftime("%Y%m%dT%H%M%S")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_at").parquet(wh.quality_path))
    return fresh["status"]


def recorded_report(wh: Warehouse, now: dt.datetime) -> DataFrame:
    """The verdicts of the run at ``now``: check_name, failures and status."""
    schema = "check_name string, failures long, status string, run_at string"
    return (wh.spark.read.schema(schema).parquet(wh.quality_path)
            .where(F.col("run_at") == now.strftime("%Y%m%dT%H%M%S")).drop("run_at"))


# ---------------------------------------------------------------- jobs

def nightly_on_new_warehouse(spark: SparkSession, tables_dir: str, now: dt.datetime = NIGHTLY_NOW,
                             staging_schema: str | None = None) -> Warehouse:
    """Run the nightly job once on a fresh warehouse fed from ``tables_dir``."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    nightly_run(wh, *table_files(spark, tables_dir, "raw_flights"), now, staging_schema=staging_schema)
    return wh


def nightly_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nightly run on an empty warehouse; returns the merged fact (id + 25 columns)."""
    return nightly_on_new_warehouse(spark, tables_dir, staging_schema="staging").fact()


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 recorded verdicts of a nightly run: check_name, failures, status."""
    return recorded_report(nightly_on_new_warehouse(spark, tables_dir), NIGHTLY_NOW)


def delay_by_weekday_and_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delays by weekday and part of the day, read through the stored calendar and clock."""
    wh = nightly_on_new_warehouse(spark, tables_dir)
    fact = wh.fact(["date_id", "scheduled_departure_time_id", "departure_delay", "arrival_delay"])
    return dashboards.weekday_and_period(fact, wh.dims())


def publish_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging view and the six star tables; list what was published."""
    from .star import build_fact, stage_flights as staged_rows
    root = new_work_dir(spark, "publish")
    raw = f"{tables_dir.rstrip('/')}/raw_flights.parquet"
    view = publish_staging_view_at(spark, root, raw)
    staged = staged_rows(spark, tables_dir)
    tables = {
        "dim_date": dimensions.dim_date(spark, as_of=dt.date(2025, 12, 31)),
        "dim_time": dimensions.dim_time(spark),
        "dim_origin": dimensions.dim_origin(staged),
        "dim_destination": dimensions.dim_destination(staged),
        "dim_flight_status": dimensions.dim_flight_status(staged),
    }
    tables["fact_flights"] = build_fact(spark, staged)
    published = [view] + publish_tables(spark, root, tables)
    return spark.createDataFrame(published, "schema_name string, object_name string, kind string")


# In SQL (DuckDB dialect), used to test the job: the fact after one nightly run on an empty
# warehouse - live flights only, dimensions numbered from the live rows.
def _nightly_sql() -> str:
    from .star import LIVE_STAGED_SQL, _fact_sql, _member_sql
    live_with_id = LIVE_STAGED_SQL.replace("SELECT ", "SELECT id, ", 1)
    dims = (
        _member_sql("origin_id", ["origin_city", "origin_state"], ["city", "state"],
                    ["city", "state"], staged=live_with_id),
        _member_sql("destination_id", ["destination_city", "destination_state"],
                    ["city", "state"], ["city", "state"], staged=live_with_id),
        _member_sql("status_id", ["cancellation_reason", "is_cancelled", "is_diverted"],
                    ["cancellation_reason", "is_cancelled", "is_diverted"],
                    ["is_cancelled", "cancellation_reason", "is_diverted"], staged=live_with_id))
    return _fact_sql(live_with_id, match_reason=True, as_of="2026-01-01", keep_id=True, dims=dims)


NIGHTLY_STAR_BUILD_SQL = _nightly_sql()
