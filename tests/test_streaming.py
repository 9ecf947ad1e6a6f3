"""Streaming jobs: split arrivals, restarts, replays, late rows, rankings and the log monitor."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.operators import marts
from ridelake.operators.cleaning import clean_trips
from ridelake.sources.layers import read_processed
from ridelake.sources.readers import load_zones, read_table, table_path
from ridelake.streaming import ingest_monitor, trips as streams
from ridelake.sources.schemas import PROCESSED_TRIP_COLUMNS
from ridelake.sources.readers import cast_to_schema
from ridelake.sources.schemas import RAW_TRIP_SCHEMA
from tests.conftest import data_dir


def _bag(rows):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("sf0.001")
    source = read_table(spark, d, "trip_records").where("year = 2024 AND month IN (1, 2)")
    zones = load_zones(spark, table_path(d, "zone_lookup"))
    return source, zones


def _arrivals(source, folder):
    """Three arrival files: January split in two (the second repeating some rows), then February."""
    jan = source.where("month = 1")
    first = jan.where(F.xxhash64("pickup_datetime", "trip_miles") % 2 == 0)
    second = jan.where(F.xxhash64("pickup_datetime", "trip_miles") % 2 != 0).unionByName(first.limit(20))
    feb = source.where("month = 2")
    paths = []
    for i, part in enumerate([first, second, feb]):
        p = f"{folder}/arrival_{i}"
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_in(spark, src, landing, name):
    """Make one staged arrival appear in the landing folder as a single flat file."""
    os.makedirs(landing, exist_ok=True)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(landing, f"{name}.parquet"))


def test_stream_equals_batch_cleaning_and_resumes(spark, inputs, tmp_path):
    source, zones = inputs
    staged = _arrivals(source, str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    stream_root = str(tmp_path / "stream")
    for i in range(2):
        _move_in(spark, staged[i], landing, f"a{i}")
    first = streams.run_clean_trips_stream(spark, landing, "*.parquet", zones, stream_root, 1)
    jan_expected = clean_trips(cast_to_schema(source.where("month = 1"), RAW_TRIP_SCHEMA), zones)
    assert _bag(first.collect()) == _bag(jan_expected.select(*PROCESSED_TRIP_COLUMNS).collect())
    _move_in(spark, staged[2], landing, "a2")
    out = streams.run_clean_trips_stream(spark, landing, "*.parquet", zones, stream_root, 1)
    expected = clean_trips(cast_to_schema(source, RAW_TRIP_SCHEMA), zones)
    assert _bag(out.collect()) == _bag(expected.select(*PROCESSED_TRIP_COLUMNS).collect())


def test_replayed_batch_adds_nothing(spark, inputs, tmp_path):
    source, zones = inputs
    root = str(tmp_path / "processed")
    batch = streams.keep_valid(cast_to_schema(source, RAW_TRIP_SCHEMA))
    streams.append_new_trips(batch, zones, root)
    n = read_processed(spark, root).count()
    streams.append_new_trips(batch, zones, root)
    assert read_processed(spark, root).count() == n


def test_hourly_demand_and_rankings_follow_the_stream(spark, inputs, tmp_path):
    source, zones = inputs
    landing = str(tmp_path / "landing")
    source.coalesce(1).write.parquet(str(tmp_path / "staged"))
    _move_in(spark, str(tmp_path / "staged"), landing, "all")
    clean_root = str(tmp_path / "clean")
    cleaned = streams.run_clean_trips_stream(spark, landing, "*.parquet", zones, clean_root)
    hourly = streams.run_hourly_demand_stream(spark, clean_root, str(tmp_path / "hourly"))
    late = cleaned.where(streams.is_late())
    on_time = cleaned.where(~streams.is_late())
    expected = (on_time.groupBy(F.date_trunc("hour", "pickup_datetime").alias("window_start"), "platform")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_fare").alias("revenue")))
    got = {(r.window_start, r.platform): (r.trips, round(r.revenue, 6)) for r in hourly.collect()}
    want = {(r.window_start, r.platform): (r.trips, round(r.revenue, 6)) for r in expected.collect()}
    assert got == want
    assert streams.read_late_rows(spark, str(tmp_path / "hourly")).count() == late.count()
    ranking = streams.run_top_zones_stream(spark, clean_root, str(tmp_path / "ranking"))
    assert _bag(ranking.collect()) == _bag(marts.top_zones_by_month(cleaned).collect())


# Made-up load-log records arriving in two files.
LOG_A = [{"filename": "f", "year": 2024, "month": 1, "file_size_mb": 1.5, "duration_s": 1.0,
          "status": "SUCCESS", "ingested_at": "2025-01-01T00:00:00"},
         {"filename": "f", "year": 2024, "month": 1, "file_size_mb": None, "duration_s": 1.0,
          "status": None, "ingested_at": "2025-01-01T00:00:01"}]
LOG_B = [{"filename": "f", "year": 2024, "month": 1, "file_size_mb": 2.0, "duration_s": 1.0,
          "status": "SUCCESS", "ingested_at": "2025-01-02T00:00:00"}]


def test_ingest_monitor_counts_each_record_once(spark, tmp_path):
    landing = tmp_path / "log"
    landing.mkdir()
    (landing / "a.json").write_text("\n".join(json.dumps(r) for r in LOG_A))
    out_root = str(tmp_path / "monitor")
    first = {(r.status,): (r.attempts, r.total_mb) for r in
             ingest_monitor.run_ingest_monitor(spark, str(landing), "*.json", out_root, fmt="json").collect()}
    assert first == {("SUCCESS",): (1, 1.5), (None,): (1, 0.0)}
    (landing / "b.json").write_text("\n".join(json.dumps(r) for r in LOG_B))
    again = {(r.status,): (r.attempts, r.total_mb) for r in
             ingest_monitor.run_ingest_monitor(spark, str(landing), "*.json", out_root, fmt="json").collect()}
    assert again == {("SUCCESS",): (2, 3.5), (None,): (1, 0.0)}


def test_repeats_across_arrivals_match_under_nan_and_signed_zero(spark, tmp_path):
    from datetime import datetime

    from ridelake.sources.readers import load_zones as load
    from tests.conftest import trips_frame

    zones = load(spark, spark.createDataFrame([(1, "Queens", "Airport")], "LocationID BIGINT, Borough STRING, Zone STRING"))
    t = datetime(2024, 1, 5, 10, 0)
    # Made-up trips: each pair is one ride written twice, in two different files.
    first = [("HV0003", t, 1, 1, 2.0, 10.0, None, "N", 2024, 1), ("HV0005", t, 1, 1, 3.0, 11.0, 0.0, "N", 2024, 1)]
    second = [("HV0003", t, 1, 1, 2.0, 10.0, float("nan"), "N", 2024, 1), ("HV0005", t, 1, 1, 3.0, 11.0, -0.0, "N", 2024, 1),
              ("HV0005", t, 1, 1, 3.0, 12.0, 1.0, "N", 2024, 1)]
    landing = str(tmp_path / "landing")
    for i, rows in enumerate([first, second]):
        staged = str(tmp_path / f"staged{i}")
        trips_frame(spark, rows).coalesce(1).write.parquet(staged)
        _move_in(spark, staged, landing, f"arrival{i}")
    out = streams.run_clean_trips_stream(spark, landing, "*.parquet", zones, str(tmp_path / "stream"), 1)
    assert sorted(r.base_passenger_fare for r in out.collect()) == [10.0, 11.0, 12.0]


def test_long_running_stream_picks_up_new_files(spark, inputs, tmp_path):
    source, zones = inputs
    staged = _arrivals(source, str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    _move_in(spark, staged[0], landing, "a0")
    stream_root = str(tmp_path / "stream")
    query = streams.start_clean_trips_stream(spark, landing, "*.parquet", zones, stream_root, every="1 second")
    try:
        query.processAllAvailable()
        first = read_processed(spark, f"{stream_root}/processed").count()
        _move_in(spark, staged[2], landing, "a2")
        query.processAllAvailable()
        assert read_processed(spark, f"{stream_root}/processed").count() > first
    finally:
        query.stop()
