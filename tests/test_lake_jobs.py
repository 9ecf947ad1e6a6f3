"""Lake jobs: idempotent re-runs, empty periods, month spellings, failures and recovery."""

from __future__ import annotations

import glob
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelake.operators import lake as lake_ops
from ridelake.plans import pipeline
from ridelake.sources import files
from ridelake.sources.layers import Lake, done_periods, read_mart, read_processed
from ridelake.sources.readers import load_zones, read_ingest_log, read_table, scan_trips, table_path
from tests.conftest import data_dir, trips_frame


@pytest.fixture(scope="module")
def small(spark):
    d = data_dir("sf0.001")
    return (scan_trips(spark, table_path(d, "trip_records")),
            load_zones(spark, table_path(d, "zone_lookup")),
            read_table(spark, d, "trip_records"))


def _mtimes(root):
    out = {}
    for base, _dirs, names in os.walk(root):
        for n in names:
            p = os.path.join(base, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_rewrite_of_one_period_leaves_others_untouched(spark, small, tmp_path):
    raw, zones, _ = small
    root = str(tmp_path / "processed")
    counts = pipeline.clean_and_write(spark, raw, zones, root)
    total = read_processed(spark, root).count()
    before = _mtimes(root)
    target = (2024, 1)
    pipeline.clean_and_write(spark, raw, zones, root, [target])
    after = _mtimes(root)
    changed = {p for p in after if before.get(p) != after[p]}
    assert changed and all("/year=2024/month=1/" in p for p in changed)
    assert read_processed(spark, root).count() == total
    assert done_periods(spark, root) == set(counts)


def test_period_that_cleans_to_nothing_replaces_old_output(spark, small, tmp_path):
    raw, zones, _ = small
    root = str(tmp_path / "processed")
    pipeline.clean_and_write(spark, raw, zones, root, [(2024, 1)])
    assert read_processed(spark, root, 2024, 1).count() > 0
    empty = raw.where(F.lit(False))
    pipeline.clean_and_write(spark, empty, zones, root, [(2024, 1)])
    assert (2024, 1) in done_periods(spark, root)
    assert read_processed(spark, root).where("year = 2024 AND month = 1").count() == 0


def test_padded_month_folder_is_the_same_period(spark, small, tmp_path):
    raw, zones, _ = small
    root = str(tmp_path / "processed")
    pipeline.clean_and_write(spark, raw, zones, root, [(2024, 2)])
    expected = read_processed(spark, root, 2024, 2).count()
    os.rename(f"{root}/year=2024/month=2", f"{root}/year=2024/month=02")
    assert read_processed(spark, root, 2024, 2).count() == expected
    assert read_processed(spark, root).where("month = 2").count() == expected


def test_missing_processed_layer_fails_the_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_processed(spark, str(tmp_path / "nothing"))


def test_backfill_isolates_a_failing_month(spark, small, tmp_path):
    raw, zones, _ = small
    root = str(tmp_path / "processed")
    broken = raw.withColumn(
        "trip_miles",
        F.when((F.col("year") == 2024) & (F.col("month") == 2), F.raise_error(F.lit("unreadable month")))
        .otherwise(F.col("trip_miles")))
    periods = [(2024, 1), (2024, 2), (2024, 3), (2024, 1)]
    out = {(r.year, r.month): (r.status, r.rows)
           for r in pipeline.backfill_months(spark, broken, zones, root, periods).collect()}
    assert set(out) == {(2024, 1), (2024, 2), (2024, 3)}
    assert out[(2024, 2)] == ("ERROR", None)
    assert out[(2024, 1)][0] == out[(2024, 3)][0] == "SUCCESS"
    assert out[(2024, 1)][1] == read_processed(spark, root, 2024, 1).count()
    assert (2024, 2) not in done_periods(spark, root)
    before = _mtimes(root)
    again = pipeline.backfill_months(spark, raw, zones, root, [(2024, 1), (2024, 3)]).collect()
    assert all(r.status == "SUCCESS" for r in again)
    assert _mtimes(root) == before


def test_landing_skips_present_months_and_logs_attempts(spark, small, tmp_path):
    _, _, source = small
    lake = Lake(str(tmp_path / "lake"))
    # A made-up listing: 2024-01 is already in the raw layer (spelled with a leading zero).
    listing = spark.createDataFrame(
        [("raw/year=2024/month=01/fhvhv_tripdata_2024-01.x.parquet", 10, datetime(2024, 3, 1))],
        "path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ")
    periods = [(2024, 1), (2024, 2)]
    out = {(r.year, r.month): (r.action, r.rows)
           for r in pipeline.land_raw_months(spark, source, listing, lake, periods).collect()}
    n_feb = source.where("year = 2024 AND month = 2").count()
    assert out == {(2024, 1): ("skipped", 0), (2024, 2): ("landed", n_feb)}
    assert not os.path.exists(f"{lake.raw}/year=2024/month=1")
    landed = pipeline.read_raw_layer(spark, lake.raw)
    assert landed.count() == n_feb
    assert set(spark.read.parquet(lake.raw).columns) == set(source.columns)
    log_rows = read_ingest_log(spark, lake.ingest_log).collect()
    assert sorted((r.year, r.month, r.status, r.filename) for r in log_rows) == [
        (2024, 1, "SKIPPED", "fhvhv_tripdata_2024-01.parquet"), (2024, 2, "SUCCESS", "fhvhv_tripdata_2024-02.parquet")]
    files_before = sorted(os.listdir(f"{lake.raw}/year=2024/month=2"))
    again = pipeline.land_raw_months(spark, source, listing, lake, periods)
    assert {(r.year, r.month): (r.action, r.rows) for r in again.collect()} == out
    assert sorted(os.listdir(f"{lake.raw}/year=2024/month=2")) == files_before


def test_refresh_marts_replaces_instead_of_doubling(spark, small, tmp_path):
    raw, zones, _ = small
    lake = Lake(str(tmp_path / "lake"))
    pipeline.clean_and_write(spark, raw, zones, lake.processed)
    first = {r.mart: r.rows for r in pipeline.refresh_marts(spark, lake).collect()}
    second = {r.mart: r.rows for r in pipeline.refresh_marts(spark, lake).collect()}
    assert first == second and set(first) == {"platform_by_year", "demand_by_hour", "borough_stats",
                                                "top_zones_by_month"}
    assert read_mart(spark, lake.output, "platform_by_year").count() == first["platform_by_year"]


def test_missing_mart_reads_empty(spark, tmp_path):
    assert read_mart(spark, str(tmp_path), "borough_stats").count() == 0


def test_run_period_rejects_bad_periods_before_writing(spark, small, tmp_path):
    _, zones, source = small
    lake = Lake(str(tmp_path / "lake"))
    for y, m in [(2020, 5), (2024, 13), (2027, 5)]:
        with pytest.raises(ValueError):
            pipeline.run_period(spark, source, zones, lake, y, m, as_of=(2027, 1))
    assert not os.path.exists(lake.root)


def test_run_period_end_to_end(spark, small, tmp_path):
    _, zones, source = small
    lake = Lake(str(tmp_path / "lake"))
    row = pipeline.run_period(spark, source, zones, lake, 2024, 1).first()
    assert row.raw_rows == source.where("year = 2024 AND month = 1").count()
    assert row.clean_rows == read_processed(spark, lake.processed, 2024, 1).count() > 0
    assert row.marts == 4
    again = pipeline.run_period(spark, source, zones, lake, 2024, 1).first()
    assert tuple(again) == tuple(row)


# A made-up object listing covering each kind of key.
LISTING = [
    ("raw/year=2024/month=01/fhvhv_tripdata_2024-01.a.parquet", 100),
    ("raw/year=2024/month=2/fhvhv_tripdata_2024-02.b.parquet", 200),
    ("raw/year=2024/month=03/fhvhv_tripdata_2024-03.c.parquet", 300),
    ("processed/year=2024/month=1/chunk_a_00.parquet", 1048576),
    ("processed/year=2024/month=01/_SUCCESS.x", 0),
    ("processed/year=2024/month=2/chunk_b_00.parquet", 0),
    ("processed/year=2024/month=02/chunk_b_01.parquet", 1048576),
    ("processed/year=2024/month=2/_temporary/0/part-1.parquet", 5),
    ("output/platform_by_year/part-0.parquet", 7),
    ("metadata/ingest_log.y.json", 9),
]


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame([(p, s, datetime(2024, 5, 1)) for p, s in LISTING],
                                 "path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ")


def test_pending_and_stopped_periods(listing):
    assert [tuple(r) for r in lake_ops.pending_periods(listing).collect()] == [(2024, 2), (2024, 3)]
    assert len(lake_ops.pending_periods(listing, force=True).collect()) == 3
    stopped = [tuple(r) for r in lake_ops.stopped_periods(listing).collect()]
    assert stopped == [(2024, 2, 2, 1.0)]


def test_inventory_and_paths(listing):
    inv = {(r.layer, r.year, r.month): (r.files, r.complete)
           for r in lake_ops.lake_inventory(listing, (2024, 1), (2024, 4)).collect()}
    assert inv[("raw", 2024, 1)] == (1, True)
    assert inv[("processed", 2024, 1)] == (1, True)
    assert inv[("processed", 2024, 2)] == (2, False)
    assert inv[("raw", 2024, 4)] == (0, False)
    paths = {r.path: r.period_dir for r in lake_ops.period_paths(listing).collect()}
    assert paths["raw/year=2024/month=2/fhvhv_tripdata_2024-02.b.parquet"] == "raw/year=2024/month=02/"
    assert "output/platform_by_year/part-0.parquet" not in paths


def test_resume_rebuilds_stopped_periods(spark, small, listing, tmp_path):
    raw, zones, _ = small
    root = str(tmp_path / "processed")
    stale = f"{root}/year=2024/month=2"
    os.makedirs(stale)
    spark.createDataFrame([(1,)], "x INT").write.parquet(f"{stale}/leftover")
    report = pipeline.resume_stopped_periods(spark, listing, raw, zones, root).collect()
    assert [(r.year, r.month) for r in report] == [(2024, 2)]
    assert not os.path.exists(f"{stale}/leftover")
    assert (2024, 2) in done_periods(spark, root)
    assert read_processed(spark, root, 2024, 2).count() > 0


def test_file_listing_includes_markers(spark, small, tmp_path):
    raw, zones, _ = small
    lake = Lake(str(tmp_path / "lake"))
    pipeline.clean_and_write(spark, raw, zones, lake.processed, [(2024, 1)])
    keys = [r.path for r in files.list_objects(spark, lake.root).collect()]
    assert "processed/year=2024/month=1/_SUCCESS" in keys
    folders = [f"{lake.processed}/year=2024/month=1", f"{lake.raw}/year=2024/month=1"]
    assert sorted(r.path for r in files.list_objects(spark, lake.root, folders).collect()) == sorted(k for k in keys if "/month=1/" in k)
    assert [tuple(r) for r in lake_ops.pending_periods(files.list_objects(spark, lake.root)).collect()] == []


def test_reconcile_flags_disagreements(spark, listing):
    log = spark.createDataFrame(
        [("f", 2024, 1, 1.0, 1.0, "SUCCESS", "2024-02-01T00:00:00"),
         ("f", 2024, 2, 1.0, 1.0, "ERROR", "2024-03-01T00:00:00"),
         ("f", 2024, 4, 1.0, 1.0, "SUCCESS", "2024-05-01T00:00:00")],
        "filename STRING, year INT, month INT, file_size_mb DOUBLE, duration_s DOUBLE, status STRING, "
        "ingested_at STRING")
    got = [tuple(r) for r in lake_ops.ingest_lake_reconcile(log, listing).collect()]
    assert got == [(2024, 2, False, True), (2024, 3, False, True), (2024, 4, True, False)]


def test_trips_frame_round_trip(spark):
    df = trips_frame(spark, [("HV0003", datetime(2024, 1, 1), 1, 2, 1.0, 2.0, None, "N", 2024, 1)])
    assert df.count() == 1


def test_stored_mart_is_reused_until_a_period_changes(spark, small, tmp_path):
    from ridelake.sources.layers import mart_is_current, write_mart
    from ridelake.operators.marts import platform_by_year

    raw, zones, _ = small
    lake = Lake(str(tmp_path / "lake"))
    pipeline.clean_and_write(spark, raw, zones, lake.processed)
    assert not mart_is_current(spark, lake.output, "platform_by_year", lake.processed)
    write_mart(platform_by_year(read_processed(spark, lake.processed)), lake.output, "platform_by_year")
    assert mart_is_current(spark, lake.output, "platform_by_year", lake.processed)
    pipeline.clean_and_write(spark, raw, zones, lake.processed, [(2024, 1)])
    assert not mart_is_current(spark, lake.output, "platform_by_year", lake.processed)


def _trip(year, month, day, zone=132, fare=20.0):
    return ("HV0003", datetime(year, month, day, 8), zone, 2, 3.5, fare, 1.0, "N", year, month)


def _tables(spark, folder, trips, zone_name="Airport"):
    """A made-up input folder: trips as a folder of files, and two zones."""
    table = f"{folder}/trip_records.parquet"
    for part in trips:
        trips_frame(spark, part).coalesce(1).write.mode("append").parquet(table)
    zones = [(132, "Queens", zone_name, "Airports"), (2, "Bronx", "Park", "Boro")]
    (spark.createDataFrame(zones, "LocationID BIGINT, Borough STRING, Zone STRING, service_zone STRING")
     .coalesce(1).write.mode("overwrite").parquet(f"{folder}/zone_lookup.parquet"))


def test_reports_follow_changed_sources_and_leave_other_months_alone(spark, tmp_path, lake_root):
    from ridelake import jobs

    tables = str(tmp_path / "tables")
    _tables(spark, tables, [[_trip(2024, 1, 5)], [_trip(2024, 2, 5)]])
    counts = lambda: {(r.month, r.pickup_zone): r.trips for r in jobs.zone_month_counts(spark, tables).collect()}
    assert counts() == {(1, "Airport"): 1, (2, "Airport"): 1}
    january = lambda: sorted(glob.glob(f"{lake_root}/lake-*/processed/year=2024/month=1/*.parquet"))
    before = january()
    trips_frame(spark, [_trip(2024, 2, 6), _trip(2024, 3, 1)]).write.mode("append").parquet(f"{tables}/trip_records.parquet")
    assert counts() == {(1, "Airport"): 1, (2, "Airport"): 2, (3, "Airport"): 1}
    assert january() == before
    _tables(spark, tables, [], zone_name="Harbour")
    assert counts() == {(1, "Harbour"): 1, (2, "Harbour"): 2, (3, "Harbour"): 1}


def test_an_earlier_result_stays_readable_and_run_period_builds_full_marts(spark, tmp_path, lake_root):
    from ridelake import jobs

    tables = str(tmp_path / "tables")
    _tables(spark, tables, [[_trip(2023, 1, 5), _trip(2024, 1, 5)]])
    with pytest.raises(FileNotFoundError):
        jobs.run_period(spark, tables, 2024, 5)
    row = jobs.run_period(spark, tables, 2024, 1).first()
    assert (row.raw_rows, row.clean_rows, row.marts) == (1, 1, 4)
    first = jobs.platform_by_year(spark, tables)
    jobs.platform_by_year(spark, tables)
    assert [(r.year, r.total_trips, r.total_revenue) for r in first.collect()] == [(2023, 1, 21.0), (2024, 1, 21.0)]
    trips_frame(spark, [_trip(2024, 5, 2)]).write.mode("append").parquet(f"{tables}/trip_records.parquet")
    row = jobs.run_period(spark, tables, 2024, 5).first()
    assert (row.raw_rows, row.clean_rows) == (1, 1)


def test_streams_read_folders_and_old_files(spark, tmp_path, lake_root):
    from ridelake import jobs

    tables = str(tmp_path / "tables")
    _tables(spark, tables, [[_trip(2024, 1, 5)], [_trip(2024, 2, 5)]])
    month_ago = time.time() - 30 * 86400
    os.utime(sorted(glob.glob(f"{tables}/trip_records.parquet/*.parquet"))[0], (month_ago, month_ago))
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(lambda job=job: job(spark, tables).count()) for job in (jobs.stream_clean_trips, jobs.stream_top_zones_by_month)]
        assert [r.result() for r in runs] == [2, 2]


def test_stored_mart_is_one_ordered_file_and_rewrites_replace_it(spark, small, tmp_path):
    from ridelake.operators.marts import MART_ORDER, borough_stats
    from ridelake.sources.layers import write_mart

    raw, zones, _ = small
    out = str(tmp_path / "output")
    trips = pipeline.clean_trips(raw, zones)
    for _ in range(2):
        write_mart(borough_stats(trips), out, "borough_stats", MART_ORDER["borough_stats"])
    names = [n for n in os.listdir(f"{out}/borough_stats") if n.endswith(".parquet")]
    assert len(names) == 1
    rows = [r.trips for r in spark.read.parquet(f"{out}/borough_stats").collect()]
    assert rows == sorted(rows, reverse=True) and len(rows) == borough_stats(trips).count()
