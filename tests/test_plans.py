"""Physical plans: pushed filters, pruned columns, broadcast joins, per-group limits, no Python."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from ridelake.operators import marts
from ridelake.operators.cleaning import add_dropoff_zone, clean_trips
from ridelake.plans import pipeline
from ridelake.sources.layers import read_processed
from ridelake.sources.readers import load_zones, scan_raw_month, scan_trips, table_path
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("sf0.001")
    return scan_trips(spark, table_path(d, "trip_records")), load_zones(spark, table_path(d, "zone_lookup"))


def test_cleaning_pushes_filters_and_broadcasts_zones(tables):
    raw, zones = tables
    text = plan(clean_trips(raw, zones, {(2024, 1): 2}))
    assert "GreaterThan(base_passenger_fare,0.0)" in text and "GreaterThan(trip_miles,0.0)" in text
    assert "BroadcastHashJoin" in text
    shuffles = re.findall(r"^\(\d+\) Exchange$", text, flags=re.M)
    assert len(shuffles) == 2  # the trips once, the small catalogue's distinct once
    assert "driver_pay" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_raw_month_filter_reaches_the_scan(spark):
    text = plan(scan_raw_month(spark, table_path(data_dir("sf0.001"), "trip_records"), 2024, 1))
    assert "EqualTo(year,2024)" in text and "EqualTo(month,1)" in text


def test_a_period_in_the_file_name_is_read_once_for_each_file(spark, tmp_path):
    """Trips find their month by their file, in folders with special characters too; no name is searched for each trip."""
    folder = str(tmp_path / "new trips é%20")
    for zone, name in [(1, "2024-01"), (2, "2024-12"), (3, "unknown")]:
        trip = spark.sql(f"SELECT {zone} AS PULocationID, 'fhvhv_tripdata_{name}' AS file")
        trip.write.mode("append").partitionBy("file").parquet(folder)
    trips = scan_trips(spark, folder)
    found = trips.select("PULocationID", "year", "month").orderBy("PULocationID").collect()
    assert [tuple(r) for r in found] == [(1, 2024, 1), (2, 2024, 12), (3, None, None)]
    assert "regexp" not in plan(trips.where("year = 2024 AND month IN (1, 12)"))


def test_period_read_prunes_partitions(spark, tables, tmp_path):
    raw, zones = tables
    root = str(tmp_path / "processed")
    pipeline.clean_and_write(spark, raw, zones, root, [(2024, 1), (2024, 2)])
    text = plan(read_processed(spark, root, 2024, 1))
    assert "PartitionFilters: [isnotnull(year" in text and "(month#" in text


def test_monthly_ranking_uses_a_group_limit(tables):
    raw, zones = tables
    assert "WindowGroupLimit" in plan(marts.top_zones_by_month(clean_trips(raw, zones)))


def test_dropoff_join_is_broadcast(tables):
    raw, zones = tables
    assert "BroadcastHashJoin" in plan(add_dropoff_zone(clean_trips(raw, zones), zones))


def test_marts_aggregate_partially_before_the_shuffle(tables):
    raw, zones = tables
    text = plan(marts.platform_by_year(clean_trips(raw, zones)))
    assert text.count("HashAggregate") >= 4
