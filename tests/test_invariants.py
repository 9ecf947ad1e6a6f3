"""Laws between the marts, and results that must not depend on partitioning or session time zone."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridelake.operators import marts, trends
from ridelake.operators.cleaning import add_dropoff_zone, clean_trips
from ridelake.sources.readers import load_zones, scan_trips, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("sf0.01")
    return scan_trips(spark, table_path(d, "trip_records")), load_zones(spark, table_path(d, "zone_lookup"))


def test_marts_add_up_to_the_cleaned_trips(inputs):
    raw, zones = inputs
    trips = clean_trips(raw, zones).cache()
    n, revenue = trips.agg(F.count(F.lit(1)), F.sum("total_fare")).first()
    pby = marts.platform_by_year(trips).agg(F.sum("total_trips"), F.sum("total_revenue")).first()
    assert pby[0] == n and math.isclose(pby[1], revenue, rel_tol=1e-9)
    assert marts.demand_by_hour(trips).agg(F.sum("trips")).first()[0] == n
    bs = marts.borough_stats(trips).agg(F.sum("trips"), F.sum("revenue")).first()
    assert bs[0] == n and math.isclose(bs[1], revenue, rel_tol=1e-9)
    assert marts.zone_month_counts(trips).agg(F.sum("trips")).first()[0] == n
    assert add_dropoff_zone(trips, zones).count() == n
    flows = trends.borough_flow_matrix(trips, zones).agg(F.sum("trips")).first()[0]
    assert flows == n
    shares = trends.platform_share_by_month(trips).groupBy("year", "month").agg(F.sum("trip_share_pct").alias("s"))
    assert all(math.isclose(r.s, 100.0, rel_tol=1e-9) for r in shares.collect())


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_results_survive_repartitioning(inputs):
    raw, zones = inputs
    base = _rows(marts.top_zones_by_month(clean_trips(raw, zones)))
    shuffled = _rows(marts.top_zones_by_month(clean_trips(raw.repartition(7, "tips"), zones)))
    assert base == shuffled


def test_results_survive_a_session_time_zone_change(spark, inputs):
    raw, zones = inputs

    def snapshot():
        trips = clean_trips(raw, zones)
        return (_rows(trips.groupBy("hour", "day_of_week").count()),
                _rows(trends.daily_trip_counts(trips)), _rows(trends.late_pickups_by_period(trips)))

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
