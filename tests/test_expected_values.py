"""Reports over small tables, against results worked out by hand: ties, year ends, gaps and NULL groups."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ridelake.operators import approx, dashboard, ingest, trends

TRIPS = "platform STRING, year INT, month INT, pickup_datetime TIMESTAMP_NTZ, pickup_zone STRING, DOLocationID BIGINT, total_fare DOUBLE"
PLATFORMS = "platform STRING, year INT, total_trips BIGINT, total_revenue DOUBLE, avg_fare DOUBLE, avg_miles DOUBLE, shared_trips BIGINT"
RANKING = "year INT, month INT, pickup_zone STRING, trips BIGINT, rank INT"
LOG = "filename STRING, year INT, month INT, file_size_mb DOUBLE, duration_s DOUBLE, status STRING, ingested_at TIMESTAMP_NTZ"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def platforms(spark):
    return spark.createDataFrame([
        ("Uber", 2023, 100, 1000.0, 10.0, 2.0, 5), ("Uber", 2024, 150, 1800.0, 12.0, 2.0, 6),
        ("Lyft", 2024, 50, 700.0, 14.0, 3.0, 1), ("HV0004", 2024, 9, 90.0, 10.0, 1.0, 0)], PLATFORMS)


@pytest.fixture(scope="module")
def ranking(spark):
    return spark.createDataFrame([
        (2023, 12, "Astoria", 9, 1), (2023, 12, None, 5, 2), (2024, 1, None, 8, 1), (2024, 1, "Bushwick", 4, 2),
        (2024, 1, "Astoria", 4, 2), (2024, 3, "Astoria", 7, 1)], RANKING)


def test_dashboard_figures(platforms, ranking):
    assert rows(dashboard.period_kpis(platforms)) == [(200, 2500.0, 13.0, 7)]  # the latest year, Uber and Lyft
    assert rows(dashboard.period_kpis(platforms, 2023)) == [(100, 1000.0, 10.0, 5)]
    assert rows(dashboard.period_kpis(platforms, 2022)) == []
    periods = rows(dashboard.available_periods(platforms, ranking))
    assert [(y, m, default) for y, m, _, default in periods] == [(2023, 12, False), (2024, 1, True), (2024, 3, False)]
    assert len(rows(dashboard.available_periods(platforms, ranking.limit(0)))) == 24
    top = dashboard.period_top_zones(ranking, platforms)
    assert rows(top.select("position", "pickup_zone", "trips")) == [(1, "Astoria", 4), (2, "Bushwick", 4)]


def test_rank_changes_cross_the_year_end_but_not_a_gap(ranking):
    changes = {(y, m, zone): (before, change) for y, m, zone, _, before, change in rows(trends.zone_rank_changes(ranking))}
    assert changes == {
        (2023, 12, "Astoria"): (None, None), (2023, 12, None): (None, None), (2024, 1, None): (2, 1),
        (2024, 1, "Astoria"): (1, -1), (2024, 1, "Bushwick"): (None, None), (2024, 3, "Astoria"): (None, None)}


def test_monthly_trend_and_rolling_mean(spark):
    months = [(2023, 12)] * 2 + [(2024, 1)] * 3 + [(2024, 3)]
    trips = spark.createDataFrame([("Uber", y, m, datetime(y, m, 1), None, 1, 2.0) for y, m in months], TRIPS)
    assert rows(trends.monthly_platform_trend(trips)) == [
        ("Uber", 2023, 12, 2, 4.0, None, None), ("Uber", 2024, 1, 3, 6.0, 2, 50.0), ("Uber", 2024, 3, 1, 2.0, None, None)]
    daily = spark.createDataFrame([("Uber", date(2023, 12, 30), 7), ("Uber", date(2024, 1, 5), 14), ("Uber", date(2024, 1, 6), 7)],
                                  "platform STRING, pickup_date DATE, trips BIGINT")
    assert [r[3] for r in rows(trends.rolling_7day_trips(daily))] == [1.0, 3.0, 3.0]


def test_dropoff_reports_count_by_zone_name(spark):
    zones = spark.createDataFrame([(1, "Queens", "Astoria"), (2, "Queens", "Astoria"), (3, None, None)],
                                  "LocationID BIGINT, Borough STRING, Zone STRING")
    # Two ids share a name; 3 is unnamed and 9 unknown.
    trips = spark.createDataFrame([("Uber", 2024, 1, None, zone, to, 2.0) for zone, to in
                                   [("Soho", 1), ("Soho", 2), ("Soho", 3), ("Soho", 9), ("Noho", 2), (None, 1)]], TRIPS)
    assert rows(trends.top_routes_by_year(trips, zones).select("year", "pickup_zone", "dropoff_zone", "trips", "position")) == [
        (2024, "Soho", "Astoria", 2, 1), (2024, "Noho", "Astoria", 1, 2)]
    assert sorted(rows(trends.dropoff_top_zones_by_month(trips, zones)), key=lambda r: r[4]) == [
        (2024, 1, "Astoria", 4, 1), (2024, 1, None, 2, 2)]


def test_load_log_reports(spark):
    first, later = datetime(2024, 2, 1), datetime(2024, 2, 2)
    log = spark.createDataFrame([
        ("a", 2024, 1, 10.0, 5.0, "ERROR", first), ("a", 2024, 1, 20.0, 5.0, "SUCCESS", later), ("a", 2024, 1, None, 2.0, "ERROR", later),
        ("b", 2024, 2, 30.0, None, "ERROR", first)], LOG)
    assert rows(ingest.ingest_latest_status(log)) == [(2024, 1, 3, later, "SUCCESS"), (2024, 2, 1, first, "ERROR")]
    assert rows(ingest.ingest_retry_summary(log)) == [(2024, 1, 3, 1, 2, later, 30.0), (2024, 2, 1, 0, 1, None, 30.0)]
    assert rows(ingest.ingest_duration_stats(log)) == [("ERROR", 3, 3.5, 5.0, 40.0, 2.0), ("SUCCESS", 1, 5.0, 5.0, 20.0, 4.0)]


def test_approximate_median_lies_near_the_middle_rank(spark):
    trips = spark.range(1001).selectExpr("CAST(7 AS BIGINT) AS PULocationID", "'Soho' AS pickup_zone", "CAST(id AS DOUBLE) AS trip_miles")
    found = approx.approx_median_miles_by_zone(trips).first().asDict()
    assert any(isinstance(v, float) and 490 <= v <= 510 for v in found.values()), found
