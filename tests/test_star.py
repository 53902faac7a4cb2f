"""Star schema and dashboards against their DuckDB statements at sf0.01."""

import os

import pytest

from contrail.plans import dashboards, star
from helpers import assert_same, data_root, duck, sf_dir

CASES = [
    (star.stage_flights, star.STAGE_FLIGHTS_SQL),
    (star.cdc_latest, star.CDC_LATEST_SQL),
    (star.dim_origin, star.DIM_ORIGIN_SQL),
    (star.dim_destination, star.DIM_DESTINATION_SQL),
    (star.dim_flight_status, star.DIM_FLIGHT_STATUS_SQL),
    (star.fact_flights, star.FACT_FLIGHTS_SQL),
    (star.fact_flights_status_fanout, star.FACT_FLIGHTS_STATUS_FANOUT_SQL),
    (dashboards.delay_kpis, dashboards.DELAY_KPIS_SQL),
    (dashboards.on_time_performance, dashboards.ON_TIME_PERFORMANCE_SQL),
    (dashboards.disruption_breakdown, dashboards.DISRUPTION_BREAKDOWN_SQL),
    (dashboards.delay_causes, dashboards.DELAY_CAUSES_SQL),
    (dashboards.airport_congestion, dashboards.AIRPORT_CONGESTION_SQL),
    (dashboards.delay_cube, dashboards.DELAY_CUBE_SQL),
    (dashboards.cancellation_spikes, dashboards.CANCELLATION_SPIKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_its_sql(spark, job, sql):
    d = sf_dir("0.01")
    assert_same(job(spark, d), duck(d), sql)


# Row-for-row jobs have one right answer even on the odd copy; cdc_latest may
# pick any of several distinct rows that tie on both times, so it is checked
# by its laws instead.
ODD_CASES = [c for c in CASES[:7] if c[0] is not star.cdc_latest]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_its_sql_on_odd_rows(spark, job, sql):
    d = os.path.join(data_root(), "odd")
    assert_same(job(spark, d), duck(d), sql)


def test_latest_change_laws_on_odd_rows(spark):
    from pyspark.sql import functions as F
    d = os.path.join(data_root(), "odd")
    raw = spark.read.parquet(f"{d}/raw_flights.parquet")
    got = star.cdc_latest(spark, d)
    assert got.count() == got.select("id").distinct().count()
    # Each returned row is one of the newest rows of its id.
    newest = (raw.where("id IS NOT NULL")
              .groupBy("id").agg(F.max_by(F.struct("event_time", "ingestion_time"),
                                          F.struct("event_time", "ingestion_time")).alias("k")))
    joined = got.join(newest, "id")
    assert joined.where(~F.col("k").eqNullSafe(F.struct("event_time", "ingestion_time"))).count() == 0
    # Reading the rows twice over (every row repeated) changes nothing.
    doubled = star.changes.cdc_latest(raw.unionByName(raw))
    assert doubled.select("id").exceptAll(got.select("id")).count() == 0
    assert doubled.count() == got.count()


def test_spikes_found_at_larger_scale(spark):
    d = sf_dir("0.1")
    assert_same(dashboards.cancellation_spikes(spark, d), duck(d),
                dashboards.CANCELLATION_SPIKES_SQL)
