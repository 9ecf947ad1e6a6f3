"""Cleaning rules on hand-written trips, and the marts and figures built from them.

The trips and zones below are made up for the test; each row exercises one rule.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ridelake.operators import dashboard, marts
from ridelake.operators.cleaning import add_dropoff_zone, clean_quality_report, clean_trips
from ridelake.sources.readers import load_zones
from tests.conftest import trips_frame

NAN = float("nan")
T = datetime


def edge_rows():
    p = (2024, 1)
    return [
        ("HV0003", T(2024, 1, 1, 8, 15), 1, 2, 2.0, 10.0, 2.0, "Y", *p),      # kept: Uber
        ("HV0003", T(2024, 1, 1, 8, 15), 1, 2, 2.0, 10.0, 2.0, "Y", *p),      # duplicate of the first
        ("HV0005", T(2024, 1, 7, 23, 59, 59), 2, 1, 4.0, 20.0, None, "N", *p),  # kept: Lyft, Sunday
        ("HV0005", T(2024, 1, 7, 23, 59, 59), 2, 1, 4.0, 20.0, NAN, "N", *p),   # duplicate once NaN is NULL
        ("HV0004", T(2024, 1, 2, 0, 0), 99, 1, 1.0, 5.0, 0.0, "y", *p),      # kept: Other, unknown zone
        (None, T(2024, 1, 2, 1, 0), 1, 99, 3.0, 7.0, -1.0, None, *p),         # kept: Other, negative tip
        ("HV0003", T(2023, 12, 31, 23, 50), 1, 2, 6.0, 30.0, 0.0, "N", *p),  # kept in period 2024-01
        ("HV0003", None, 1, 2, 1.0, 9.0, 0.0, "N", *p),                      # no pickup time
        ("HV0003", T(2024, 1, 3, 9), None, 2, 1.0, 9.0, 0.0, "N", *p),       # no pickup zone
        ("HV0003", T(2024, 1, 3, 9), 1, None, 1.0, 9.0, 0.0, "N", *p),       # no drop-off zone
        ("HV0003", T(2024, 1, 3, 9), 1, 2, 1.0, 0.0, 5.0, "N", *p),          # fare not above 0
        ("HV0003", T(2024, 1, 3, 9), 1, 2, 0.0, 9.0, 0.0, "N", *p),          # miles not above 0
        ("HV0003", T(2024, 1, 3, 9), 1, 2, 1.0, NAN, 0.0, "N", *p),          # NaN fare
        ("HV0003", T(2024, 1, 3, 9), 1, 2, None, 9.0, 0.0, "N", *p),         # missing miles
    ]


@pytest.fixture()
def zones(spark):
    df = spark.createDataFrame([(1, "Queens", "Airport"), (2, "Manhattan", "Midtown")],
                               "LocationID BIGINT, Borough STRING, Zone STRING")
    return load_zones(spark, df)


@pytest.fixture()
def cleaned(spark, zones):
    return clean_trips(trips_frame(spark, edge_rows()), zones)


def test_rules_keep_five_trips(cleaned):
    rows = {(r.platform, r.total_fare): r for r in cleaned.collect()}
    assert len(rows) == 5
    uber = rows[("Uber", 12.0)]
    assert (uber.hour, uber.day_of_week, uber.pickup_zone) == (8, 0, "Airport")
    lyft = rows[("Lyft", 20.0)]
    assert (lyft.hour, lyft.day_of_week, lyft.tips) == (23, 6, None)
    other = rows[("Other", 5.0)]
    assert other.pickup_zone is None and other.pickup_borough is None
    assert ("Other", 6.0) in rows
    late = rows[("Uber", 30.0)]
    assert (late.year, late.month) == (2024, 1)


def test_platform_by_year(cleaned):
    got = {r.platform: tuple(r)[1:] for r in marts.platform_by_year(cleaned).collect()}
    assert got == {
        "Lyft": (2024, 1, 20.0, 20.0, 4.0, 0),
        "Other": (2024, 2, 11.0, 5.5, 2.0, 0),
        "Uber": (2024, 2, 42.0, 21.0, 4.0, 1),
    }


def test_kpis_use_unweighted_mean(cleaned):
    pby = marts.platform_by_year(cleaned)
    kpi = dashboard.overview_kpis(pby).first()
    assert (kpi.total_trips, kpi.total_revenue, kpi.n_years) == (5, 73.0, 1)
    assert math.isclose(kpi.avg_fare, 15.5)
    weighted = dashboard.weighted_fare_kpis(pby).first()
    assert math.isclose(weighted.weighted_avg_fare, 14.6)


def test_top_zones_keep_null_zone_and_ties(cleaned):
    got = {r.pickup_zone: (r.trips, r["rank"]) for r in marts.top_zones_by_month(cleaned).collect()}
    assert got == {"Airport": (3, 1), "Midtown": (1, 2), None: (1, 2)}


def test_dropoff_join_keeps_rows(cleaned, zones):
    with_dropoff = add_dropoff_zone(cleaned, zones)
    assert with_dropoff.count() == cleaned.count()
    assert with_dropoff.where("dropoff_zone IS NULL").count() == 1


def test_quality_report_adds_up(spark):
    report = clean_quality_report(trips_frame(spark, edge_rows())).first()
    assert (report.raw_rows, report.missing_key, report.bad_fare, report.bad_miles,
            report.duplicates, report.kept) == (14, 3, 2, 2, 2, 5)


def test_bucketed_cleaning_matches_plain(spark, zones):
    raw = trips_frame(spark, edge_rows())
    plain = sorted(map(tuple, clean_trips(raw, zones).collect()), key=str)
    bucketed = sorted(map(tuple, clean_trips(raw, zones, {(2024, 1): 3}).drop("_bucket").collect()), key=str)
    assert plain == bucketed


def test_each_task_cleans_one_bucket_of_one_month(spark, zones):
    start = datetime(2024, 1, 1)
    rows = [("HV0003", start + timedelta(minutes=i // 2), 1, 2, 3.0, 10.0, 0.0 if i % 2 else -0.0, "N", 2024, 1 + i // 2 % 4)
            for i in range(1200)]
    trips = clean_trips(trips_frame(spark, rows), zones, {(2024, m): 5 for m in (1, 2, 3, 4)})
    tasks = trips.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), F.count_distinct("year", "month", "_bucket").alias("buckets")).collect()
    assert len(tasks) == 20 and {t.buckets for t in tasks} == {1}
    assert sum(t.n for t in tasks) == 600  # each trip is there twice


def test_conflicting_zone_rows_are_rejected(spark):
    df = spark.createDataFrame([(1, "Queens", "Airport"), (1, "Queens", "Other name"), (2, "X", "Y")],
                               "LocationID BIGINT, Borough STRING, Zone STRING")
    with pytest.raises(ValueError):
        load_zones(spark, df)


def test_zone_tokens_become_null_and_repeats_collapse(spark):
    df = spark.createDataFrame(
        [(1, "N/A", " Airport "), (2, "NA", ""), (2, "NA", ""), (3, "Bronx", "NULL")],
        "LocationID BIGINT, Borough STRING, Zone STRING")
    got = {r.LocationID: (r.Borough, r.Zone) for r in load_zones(spark, df).collect()}
    assert got == {1: (None, " Airport "), 2: (None, None), 3: ("Bronx", "NULL")}
