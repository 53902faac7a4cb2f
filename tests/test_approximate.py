"""Approximate dashboards stay close to the exact values."""

import pytest
from pyspark.sql import functions as F

from contrail.plans import dashboards
from helpers import sf_dir


@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_route_counts_are_within_five_per_cent(spark, scale):
    folder = sf_dir(scale)
    o, d = F.col("origin_airport_code"), F.col("destination_airport_code")
    exact = {(r.airline_code, r.year, r.month): r.routes for r in dashboards.live_flights(spark, folder).groupBy(
        "airline_code", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
            F.count_distinct(o, d).alias("routes")).collect()}
    got = dashboards.route_count_approx(spark, folder).collect()
    assert len(got) == len(exact) > 0
    for r in got:
        wanted = exact[r.airline_code, r.year, r.month]
        assert abs(r.routes - wanted) <= 0.05 * wanted
