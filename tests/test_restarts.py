"""Stored results survive failed writes, replays, new checkpoints, late files and second runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.operators import changes
from contrail.plans import warehouse
from contrail.schemas import LANDED_SCHEMA, struct_of
from contrail.sources.batches import newest_rows, read_batches, write_batch
from contrail.sources.text_files import numbered_lines
from contrail.streaming import topic_table
from helpers import sf_dir, write_flight_changes
from pyspark.sql import types as T

DONE = {"availableNow": True}
PAIR = struct_of([("id", T.IntegerType()), ("v", T.IntegerType())])


def test_a_repeated_batch_replaces_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "t")

    def write(batch, *rows, writer="job"):
        write_batch(spark.createDataFrame(rows, PAIR), path, batch, writer)
    assert newest_rows(spark, path, PAIR, ["id"]).count() == 0
    write(0, (1, 1), (2, 1))
    broken = spark.range(1).select(F.lit(2).alias("id"), F.raise_error("lost").cast("int").alias("v"))
    with pytest.raises(Exception, match="lost"):
        write_batch(broken, path, 1)
    for _ in range(2):
        write(1, (2, 2))
    write(0, (3, 9), writer="another checkpoint")
    assert read_batches(spark, path, PAIR).count() == 4
    assert {tuple(r) for r in newest_rows(spark, path, PAIR, ["id"]).collect()} == {(1, 1), (2, 2), (3, 9)}
    write(2, (2, 1))
    assert {tuple(r) for r in newest_rows(spark, path, PAIR, ["id"], ("v",)).collect()} == {(1, 1), (2, 2), (3, 9)}


def test_one_long_message_does_not_split_the_others(spark):
    rows = spark.range(500).selectExpr("0 partition", "id offset", "if(id = 7, 5000, 1) __bytes")
    assert topic_table.with_flushes(rows, 10_000, 5000).select("flush").distinct().count() == 2


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {"b.csv": [f"line {i}\r" for i in range(3000)], "a.csv": ["only", "", "é"], "skip.txt": ["x"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        got = numbered_lines(spark, str(tmp_path), str(tmp_path / "stored")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got)) == sorted(
        (name, i, line) for name in ("a.csv", "b.csv") for i, line in enumerate(files[name], 1))


def test_late_files_never_revive_a_deleted_flight(spark, tmp_path):
    """Five made-up changes of two flights, copied in an order of their own."""
    wh, stage = warehouse.Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "stage")

    def copy(*rows):
        times = {"ingestion_time": F.timestamp_seconds("event_time"), "isDelete": F.col("operation") == "d"}
        made = spark.createDataFrame(rows, "id long, event_time long, operation string, dest_city_name string").withColumns(times)
        made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in LANDED_SCHEMA]).coalesce(1).write.mode("append").parquet(stage)
        warehouse.copy_new_files(spark, stage, wh.raw_path, wh.raw_checkpoint)
        warehouse.merge_new_rows(wh, dt.date(2025, 12, 31))
        cities = wh.dims()["dim_destination"]
        return {(r.id, r.city) for r in wh.fact().join(cities, "destination_id", "left").select("id", "city").collect()}
    assert copy((1, 30, "d", "gone"), (2, 20, "u", "second")) == {(2, None)}      # no state: no match
    assert copy((1, 10, "c", "early"), (2, 10, "c", "early")) == {(2, None)}
    assert [r.city for r in wh.dims()["dim_destination"].collect()] == ["second"]
    assert {i for i, _ in copy((1, 40, "c", "again"))} == {1, 2}


def test_only_a_fact_with_rows_is_compared_with_changes(spark, tmp_path):
    """Made-up changes: an id that comes twice, one that is deleted, and a row without id."""
    wh = warehouse.Warehouse(spark, str(tmp_path / "warehouse"))
    tables = write_flight_changes(spark, tmp_path, {"id": 1, "dep_delay": 5.0}, {"id": 1, "dep_delay": 7.0, "event_time": 1767139300000},
                                  {"id": 2, "operation": "d"}, {"id": None})
    raw = spark.read.parquet(f"{tables}/raw_flights.parquet")
    changed = changes.latest_changes(raw, keep_deleted=True)
    assert warehouse.newer_changes(spark, wh.fact_path, changed, str(tmp_path / "first")) is changed
    warehouse.merge_changes(wh, raw, dt.date(2025, 12, 31), 0)
    assert {(r.id, r.departure_delay) for r in wh.fact().collect()} == {(1, 7)}
    assert warehouse.newer_changes(spark, wh.fact_path, changed, str(tmp_path / "again")).isEmpty()


def test_some_columns_of_the_fact_come_without_the_others(spark, tmp_path):
    """Made-up changes in two batches: an update, a delete, and flights without delay or date."""
    wh = warehouse.Warehouse(spark, str(tmp_path / "warehouse"))
    later = {"event_time": 1767139300000}
    for batch, rows in enumerate([({"dep_delay": 5.0}, {"dep_delay": 6.0}, {"month": None}),
                                  ({"dep_delay": 7.0, **later}, {"operation": "d", **later}, {"id": None})]):
        tables = write_flight_changes(spark, tmp_path / str(batch), *rows)
        warehouse.merge_changes(wh, spark.read.parquet(f"{tables}/raw_flights.parquet"), dt.date(2025, 12, 31), batch)
    some = wh.fact(["date_id", "departure_delay"])
    assert {tuple(r) for r in some.collect()} == {(0, "20250601", 7), (2, None, None)}
    assert some.exceptAll(wh.fact().select(some.columns)).isEmpty()
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "departure_delay" in plan and "arrival_delay" not in plan


def test_deletes_are_staged_with_the_flights_but_hold_nothing(spark, tmp_path):
    """Made-up changes; the deleted flights have a time that fits no int."""
    odd = {"crs_dep_time": 10 ** 12, "dest_city_name": "Gone"}
    tables = write_flight_changes(spark, tmp_path, {"crs_dep_time": 930, "operation": None, "isDelete": None}, {"isDelete": True, **odd},
                                  {"operation": "d", **odd})
    raw = spark.read.parquet(f"{tables}/raw_flights.parquet")
    staged = warehouse.stage_changes(raw).select("id", "deleted", "scheduled_departure_time", "destination_city", "flight_date")
    assert {tuple(r) for r in staged.collect()} == {
        (0, False, 930, None, dt.date(2025, 6, 1)), (1, True, None, None, None), (2, True, None, None, None)}
    wh = warehouse.Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.merge_changes(wh, raw, dt.date(2025, 12, 31), 0)
    stored = read_batches(spark, wh.fact_path, warehouse.FACT_SCHEMA)
    assert {(r.id, r.deleted, r.event_time is None) for r in stored.collect()} == {(0, False, False), (1, True, False), (2, True, False)}
    assert [r.id for r in wh.fact().collect()] == [0]
    assert [r.city for r in wh.dims()["dim_destination"].collect()] == [None]


def test_the_staging_view_follows_the_raw_folder(spark, tmp_path):
    raw = spark.read.parquet(f"{sf_dir('0.001')}/raw_flights.parquet").where("id is not null").limit(10)
    path = str(tmp_path / "raw")
    raw.write.parquet(path)
    schema, name, _ = warehouse.publish_staging_view_at(spark, str(tmp_path), path, "followed")
    before = spark.table(f"{schema}.{name}").count()
    raw.write.mode("append").parquet(path)
    assert spark.table(f"{schema}.{name}").count() == 2 * before > 0


def test_a_second_nightly_run_changes_nothing(spark, tmp_path):
    wh = warehouse.Warehouse(spark, str(tmp_path / "warehouse"))
    seen = []
    for _ in range(2):
        warehouse.nightly_run(wh, sf_dir("0.001"), "raw_flights.parquet", warehouse.NIGHTLY_NOW)
        assert warehouse.recorded_report(wh, warehouse.NIGHTLY_NOW).count() == 17
        seen.append([sorted(map(tuple, wh.fact().collect()), key=str), {n: d.count() for n, d in wh.dims().items()}])
    assert seen[0] == seen[1]
    assert seen[0][1]["dim_date"] == 1095 and seen[0][1]["dim_time"] == 1440


def test_the_nightly_job_takes_every_file_of_the_table(spark, tmp_path):
    tables = write_flight_changes(spark, tmp_path, {"dep_delay": 5.0}, {"dep_delay": -2.0}, {"operation": "d", "isDelete": True})
    assert {(r.id, r.departure_delay) for r in warehouse.nightly_star_build(spark, tables).collect()} == {(0, 5), (1, -2)}


def test_delays_by_weekday_cover_every_file_of_the_table(spark, tmp_path):
    """2025-06-01 was a Sunday."""
    tables = write_flight_changes(spark, tmp_path, {"crs_dep_time": 930, "dep_delay": 5.0}, {"crs_dep_time": 1130, "dep_delay": -2.0},
                                  {"crs_dep_time": 2200})
    assert {tuple(r) for r in warehouse.delay_by_weekday_and_period(spark, tables).collect()} == {
        ("Sun", "Morning", 2, 1.5, None), ("Sun", "Night", 1, None, None)}


def test_the_quality_report_covers_every_file_of_the_table(spark, tmp_path):
    tables = write_flight_changes(spark, tmp_path, {"taxi_in": -4.0}, {"taxi_in": 4.0}, {"taxi_in": -1.0})
    report = {r.check_name: r.failures for r in warehouse.quality_report(spark, tables).collect()}
    assert len(report) == 17
    assert {name: n for name, n in report.items() if n} == {"non_negative_taxi_in_time": 2}


def test_publishing_again_keeps_tables_of_others(spark, tmp_path):
    rows = spark.range(3)
    for run in ("first", "second"):
        warehouse.publish_tables(spark, str(tmp_path / run), {"published": rows}, "mart_test")
        assert spark.table("mart_test.published").count() == 3
        rows = spark.range(3, 6)
    spark.sql("CREATE TABLE mart_test.own USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="own"):
        warehouse.publish_tables(spark, str(tmp_path / "third"), {"own": rows}, "mart_test")
    assert spark.table("mart_test.own").count() == 1
