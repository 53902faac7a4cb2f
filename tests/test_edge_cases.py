"""Hand-computed edge cases of the scalar functions, lookups and checks."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import flight as X
from contrail.operators import dimensions, facts, quality, routes, staging


def test_decoders(spark):
    df = spark.createDataFrame([(0, "B", "r"), (1, "b", "x"), (2, None, None), (None, "A", "d")],
                               "f int, code string, op string")
    got = df.select(X.yes_no("f"), X.cancellation_reason("code"), X.operation_label("op")).collect()
    assert [tuple(r) for r in got] == [("No", "Weather", "Snapshot"),
                                        ("Yes", "still available", "Unknown"),
                                        (None, "still available", "Unknown"),
                                        (None, "Carrier", "Delete")]


def test_rounding_and_dates(spark):
    df = spark.createDataFrame([(2.4, 2024, 2, 30), (2.5, 2024, 14, 1), (-2.5, None, 1, 1)],
                               "x double, y long, m long, d long")
    got = df.select(X.round_to_int("x"), X.date_from_parts("y", "m", "d")).collect()
    assert [tuple(r) for r in got] == [(2, dt.date(2024, 3, 1)), (3, dt.date(2025, 2, 1)),
                                        (-3, None)]
    ts = spark.range(1).select(X.epoch_ms_to_timestamp(F.lit(1763922253123)).alias("t")).first().t
    assert ts == dt.datetime(2025, 11, 23, 18, 24, 13, 123000)


def test_calendar_and_clock(spark):
    cal = dimensions.dim_date(spark, as_of=dt.date(2024, 12, 31))
    assert cal.count() == 731
    first = cal.where("date_day = DATE'2023-01-01'").first()
    assert (first.date_id, first.day_of_week, first.week_of_year, first.quarter,
            first.day_name, first.month_name) == ("20230101", 0, 52, "Q1", "Sun", "Jan")
    assert dimensions.dim_date(spark, as_of=dt.date(2026, 1, 1)).agg(
        F.count("*"), F.max("date_day")).first() == (1095, dt.date(2025, 12, 30))
    periods = {r[0]: r[1] for r in dimensions.dim_time(spark).groupBy("time_period").count().collect()}
    assert periods == {"Midnight": 60, "Morning": 660, "Noon": 60, "Afternoon": 300,
                       "Evening": 180, "Night": 180}


def test_clock_lookup(spark):
    stg = spark.createDataFrame([(0,), (2359,), (2400,), (1260,), (None,)], "t int")
    out = facts.lookup_time_roles(stg, dimensions.dim_time(spark), [("t", "tid")])
    assert {(r.t, r.tid) for r in out.collect()} == {(0, 1), (2359, 1440), (2400, None),
                                                      (1260, None), (None, None)}


def test_zero_filled_mean_and_rate(spark):
    df = spark.createDataFrame([(30.0, 1), (None, 0), (None, None), (None, 0)],
                               "arr_delay double, cancelled int")
    r = df.agg(routes.zero_filled_avg("arr_delay").alias("a"),
               routes.cancellation_rate().alias("c")).first()
    assert (r.a, r.c) == (7.5, 25.0)
    none = spark.createDataFrame([(None,)], "cancelled int").agg(routes.cancellation_rate()).first()[0]
    assert none is None


def test_window_edges(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 0, 29, 999000), "A", "B"), (dt.datetime(2025, 1, 1, 0, 0, 30), "A", "B")],
        "ts timestamp, origin string, dest string").withColumn("arr_delay", F.lit(1.0)) \
        .withColumn("taxi_out", F.lit(1.0)).withColumn("taxi_in", F.lit(1.0)) \
        .withColumn("air_time", F.lit(1.0)).withColumn("cancelled", F.lit(0))
    ends = sorted(r.window_end for r in routes.route_performance(df, "ts").collect())
    assert ends == [dt.datetime(2025, 1, 1, 0, 0, 30), dt.datetime(2025, 1, 1, 0, 1, 0)]


def test_freshness_statuses(spark):
    now = dt.datetime(2026, 1, 1)
    def status(ages):
        rows = [(now - a,) for a in ages]
        df = spark.createDataFrame(rows, "t timestamp") if rows else spark.createDataFrame([], "t timestamp")
        return quality.check_freshness(df, "t", now).first().status
    assert status([dt.timedelta(hours=1)]) == "pass"
    assert status([dt.timedelta(hours=5)]) == "warn"
    assert status([dt.timedelta(days=10)]) == "error"
    assert status([dt.timedelta(hours=4)]) == "pass"
    assert status([]) == "error"


def test_relationships_and_non_negative(spark):
    child = spark.createDataFrame([(None,), (1,), (7,)], "k int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    r = quality.check_relationships(child, [("k", parent, "k")]).first()
    assert (r.failures, r.status) == (1, "fail")
    vals = spark.createDataFrame([(0, -1), (None, -2), (3, 3)], "a int, b int")
    got = [tuple(x) for x in quality.check_non_negative(vals, ["a", "b"]).collect()]
    assert got == [("b", 2)]


def test_staging_keeps_blanks_and_unicode_case(spark):
    raw = spark.createDataFrame([("Ärzö City, ÉX ", "ÉTAT")], "origin_city_name string, origin_state_nm string")
    exprs = dict(staging.STAGED_EXPRESSIONS)
    got = raw.select(F.expr(exprs["origin_city"]), F.expr(exprs["origin_state"])).first()
    assert tuple(got) == ("ärzö city, éx ", "état")


def test_distributed_numbering_is_dense_and_ordered(spark):
    from contrail.operators.sequence import assign_sequence
    df = spark.range(0, 30000, 1, 7).select((F.col("id") * 7919 % 30011).alias("k"))
    first = assign_sequence(df, [F.col("k")], name="pos")
    rows = sorted((r.k, r.pos) for r in first.collect())
    assert [p for _, p in rows] == list(range(1, 30001))
    # Numbering a filtered, already numbered input, starting after 100.
    second = assign_sequence(first.where(F.col("pos") % 3 == 0), [F.col("k")], name="id",
                             start=101)
    got = sorted((r.k, r.id) for r in second.collect())
    assert [i for _, i in got] == list(range(101, 101 + len(got)))
    assert [k for k, _ in got] == sorted(k for k, p in rows if p % 3 == 0)


def test_dashboards_read_only_the_columns_they_need(spark):
    from contrail.plans import dashboards
    from helpers import sf_dir
    plan = dashboards.delay_kpis(spark, sf_dir("0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "arr_delay" in plan and "taxi_out" not in plan and "dest_city_name" not in plan
