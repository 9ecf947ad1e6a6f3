"""Readers (schema unification, load log layouts, profiles), exploration views and approximations."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.operators import approx, exploration, ingest
from ridelake.sources.readers import (
    read_ingest_log,
    read_table,
    scan_raw_month,
    scan_trips,
    table_path,
    table_profile,
    typed_ingest_log,
    unify_trip_schemas,
)
from ridelake.operators.cleaning import clean_trips
from ridelake.sources.readers import load_zones
from ridelake.sources.schemas import RAW_TRIP_SCHEMA
from ridelake.streaming.trips import run_clean_trips_stream
from tests.conftest import data_dir


def test_unify_casts_each_source_before_the_union(spark):
    a = spark.createDataFrame([("HV0003", datetime(2021, 1, 1), 1, 2.0, 1.0, 2.0, "N", 2021, 1),
                               ("HV0003", datetime(2021, 1, 2), 2, float("nan"), 1.0, 2.0, "N", 2021, 1)],
                              "hvfhs_license_num STRING, pickup_datetime TIMESTAMP_NTZ, PULocationID INT, "
                              "DOLocationID DOUBLE, trip_miles DOUBLE, base_passenger_fare DOUBLE, "
                              "shared_request_flag STRING, year INT, month INT")
    b = spark.createDataFrame([("HV0005", datetime(2022, 1, 1), 3, 4, 1.0, 2.0, 0.5, "Y", 2022, 1, "x")],
                              "hvfhs_license_num STRING, pickup_datetime TIMESTAMP_NTZ, PULocationID BIGINT, "
                              "DOLocationID BIGINT, trip_miles DOUBLE, base_passenger_fare DOUBLE, tips DOUBLE, "
                              "shared_request_flag STRING, year INT, month INT, extra STRING")
    out = unify_trip_schemas(b, a)
    assert dict(out.dtypes)["PULocationID"] == "bigint" and dict(out.dtypes)["DOLocationID"] == "bigint"
    assert "extra" not in out.columns
    rows = sorted(out.collect(), key=lambda r: r.pickup_datetime)
    assert [(r.DOLocationID, r.tips) for r in rows] == [(2, None), (None, None), (4, 0.5)]


def test_unify_real_tables_keeps_every_row(spark):
    d = data_dir("sf0.001")
    trips, early = read_table(spark, d, "trip_records"), read_table(spark, d, "early_trip_records")
    out = unify_trip_schemas(trips, early)
    assert out.count() == trips.count() + early.count()
    assert out.where("year = 2021 AND tips IS NOT NULL").count() == 0


def test_table_profile_lists_every_column(spark):
    raw = read_table(spark, data_dir("sf0.001"), "trip_records")
    prof = table_profile(raw).collect()
    assert [r.column_name for r in prof] == raw.columns
    assert {r.row_count for r in prof} == {raw.count()}
    assert dict((r.column_name, r.data_type) for r in prof)["pickup_datetime"] == "timestamp_ntz"


# Made-up load-log records in both JSON layouts.
LOG_RECORDS = [
    {"filename": "fhvhv_tripdata_2024-01.parquet", "year": 2024, "month": 1, "file_size_mb": 2.5,
     "duration_s": 1.25, "status": "SUCCESS", "ingested_at": "2025-01-02T03:04:05"},
    {"filename": "fhvhv_tripdata_2024-02.parquet", "year": 2024, "month": 2, "file_size_mb": None,
     "duration_s": None, "status": "ERROR", "ingested_at": "2025-01-02 03:04:05.123456"},
]


def test_ingest_log_reads_array_lines_and_missing(spark, tmp_path):
    (tmp_path / "array").mkdir()
    (tmp_path / "array" / "log.json").write_text(json.dumps(LOG_RECORDS, indent=2))
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "log.json").write_text("\n".join(json.dumps(r) for r in LOG_RECORDS))
    for layout in ("array", "lines"):
        typed = typed_ingest_log(read_ingest_log(spark, str(tmp_path / layout))).orderBy("month").collect()
        assert [r.ingested_at for r in typed] == [datetime(2025, 1, 2, 3, 4, 5),
                                                  datetime(2025, 1, 2, 3, 4, 5, 123456)]
    missing = read_ingest_log(spark, str(tmp_path / "absent"))
    assert missing.count() == 0 and len(missing.columns) == 7
    assert jobs.ingest_kpis(spark, str(tmp_path / "absent")).count() == 0
    assert ingest.ingest_kpis(missing).collect() == [(0, 0, 0, 0.0)]  # a log without attempts


def test_files_of_one_folder_may_differ_in_types_and_lack_the_period(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for month, (pickup, dropoff) in enumerate([("int", "bigint"), ("bigint", "double"), ("double", "int"), ("int", "bigint")], 1):
        spark.sql(f"""SELECT 'HV0003' AS hvfhs_license_num, timestamp_ntz'2024-0{month}-05 10:00:00' AS pickup_datetime,
                             CAST({month} AS {pickup}) AS PULocationID, CAST(7 AS {dropoff}) AS DOLocationID, 1.5D AS trip_miles,
                             10D AS base_passenger_fare, 1D AS tips, 'N' AS shared_request_flag
                  """).coalesce(1).write.parquet(str(tmp_path / f"month{month}"))
        next((tmp_path / f"month{month}").glob("*.parquet")).rename(landing / f"fhvhv_tripdata_2024-0{month}.parquet")
    trips = scan_trips(spark, str(landing))
    assert trips.schema == RAW_TRIP_SCHEMA
    want = [(m, 7, 2024, m) for m in (1, 2, 3, 4)]
    read = ["PULocationID", "DOLocationID", "year", "month"]
    assert [tuple(r) for r in trips.select(*read).orderBy("month").collect()] == want
    assert scan_raw_month(spark, str(landing), 2024, 3).count() == 1
    zones = load_zones(spark, spark.createDataFrame([(1, "Queens", "Astoria")], "LocationID INT, Borough STRING, Zone STRING"))
    streamed = run_clean_trips_stream(spark, str(landing), "*.parquet", zones, str(tmp_path / "stream"), 3)
    assert [tuple(r) for r in streamed.select(*read).orderBy("month").collect()] == want


def test_history_formats_half_even_on_binary_values(spark):
    log = spark.createDataFrame([("f", 2024, 1, 0.25, 2.675, "SUCCESS", "2025-01-01T00:00:00"),
                                 ("f", 2024, 1, 1234.55, None, "SUCCESS", "2025-01-02T00:00:00")],
                                "filename STRING, year INT, month INT, file_size_mb DOUBLE, duration_s DOUBLE, "
                                "status STRING, ingested_at STRING")
    rows = ingest.ingest_history(typed_ingest_log(log)).collect()
    assert [(r.Tamano, r.Duracion) for r in rows] == [(f"{1234.55:.1f} MB", None), (f"{0.25:.1f} MB", f"{2.675:.1f} s")]


def test_sample_is_seeded_contained_and_sized(spark):
    month = scan_raw_month(spark, table_path(data_dir("sf0.01"), "trip_records"), 2023, 1)
    n_rows = month.count()
    first = exploration.sample_trips(month, 100, 42).collect()
    again = exploration.sample_trips(month.repartition(3), 100, 42).collect()
    assert len(first) == 100
    key = lambda rows: Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)
    assert key(first) == key(again)
    population = key(month.collect())
    assert all(population[k] >= c for k, c in key(first).items())
    assert exploration.sample_trips(month, n_rows + 10, 42).count() == n_rows
    assert key(exploration.sample_trips(month, 100, 7).collect()) != key(first)


def test_fare_histogram_bins_against_brute_force(spark):
    month = scan_raw_month(spark, table_path(data_dir("sf0.01"), "trip_records"), 2023, 1)
    fares = [r[0] for r in month.select("base_passenger_fare").collect()]
    expected = Counter()
    for f in fares:
        if f is None or math.isnan(f) or f >= 100:
            continue
        expected[0 if f < 0 else int(f // 2.5) + 1] += 1
    got = {r.bin: r.trips for r in exploration.fare_histogram(month).collect()}
    assert got == dict(expected)


def _clean(spark, scale="sf0.01"):
    d = data_dir(scale)
    return clean_trips(scan_trips(spark, table_path(d, "trip_records")), load_zones(spark, table_path(d, "zone_lookup")))


def test_approx_quantiles_meet_the_rank_bound(spark):
    trips = _clean(spark)
    got = {(r.platform, r.year): r for r in approx.approx_fare_quantiles(trips).collect()}
    values = {}
    for r in trips.select("platform", "year", "total_fare").collect():
        values.setdefault((r.platform, r.year), []).append(r.total_fare)
    for key, vals in values.items():
        n = len(vals)
        assert got[key].trips == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            at_most = sum(1 for x in vals if x <= v)
            below = sum(1 for x in vals if x < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_approx_routes_within_five_percent(spark):
    trips = _clean(spark)
    exact = {(r.year, r.month): r.n for r in
             trips.groupBy("year", "month").agg(F.count_distinct("PULocationID", "DOLocationID").alias("n")).collect()}
    for r in approx.approx_distinct_routes(trips).collect():
        assert abs(r.routes - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]


def test_heavy_zones_cover_every_heavy_id(spark):
    trips = _clean(spark)
    heavy = {(r.year, r.month, r.PULocationID) for r in approx.approx_heavy_pickup_zones(trips).collect()}
    counts = trips.groupBy("year", "month", "PULocationID").count()
    totals = trips.groupBy("year", "month").agg(F.count(F.lit(1)).alias("t"))
    for r in counts.join(totals, ["year", "month"]).collect():
        share = r["count"] / r.t
        key = (r.year, r.month, r.PULocationID)
        if share >= 0.05:
            assert key in heavy
        if share < 0.04:
            assert key not in heavy


@pytest.mark.parametrize("merged_rows", [0, exploration.MERGED_ROWS])
def test_narrowed_sample_equals_the_full_draw(spark, monkeypatch, merged_rows):
    monkeypatch.setattr(exploration, "MERGED_ROWS", merged_rows)
    month = scan_raw_month(spark, table_path(data_dir("sf0.1"), "trip_records"), 2023, 1)
    from ridelake.sources.schemas import TRIP_KEY_COLUMNS

    key = F.xxhash64(F.lit(42), *[F.col(c) for c in TRIP_KEY_COLUMNS])
    full = month.withColumn("_k", key).orderBy("_k", *TRIP_KEY_COLUMNS).limit(200).drop("_k")
    assert month.count() > 2000
    got = exploration.sample_trips(month, 200, 42).collect()
    nan_safe = lambda rows: Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                                    for r in rows)
    assert nan_safe(got) == nan_safe(full.collect())


def test_sample_of_a_month_of_copies_is_whole(spark, monkeypatch):
    monkeypatch.setattr(exploration, "MERGED_ROWS", 0)
    month = scan_raw_month(spark, table_path(data_dir("sf0.001"), "trip_records"), 2023, 1)
    copies = month.limit(1).crossJoin(spark.range(3000)).drop("id").union(month)
    total = copies.count()
    assert exploration.sample_trips(copies, 2500).count() == 2500
    assert exploration.sample_trips(copies, total + 1).count() == total
    assert exploration.sample_trips(month.limit(0), 10).count() == 0
