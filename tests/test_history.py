"""The whole history from monthly files, and reports that stay as they are beside it. Trips and logs are made up."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from ridelake import jobs
from ridelake.operators import lake as lake_ops
from ridelake.plans import history
from ridelake.sources.layers import Lake, lake_for, read_mart, read_processed
from ridelake.sources.readers import load_zones, parse_json_logs
from tests.conftest import data_dir, trips_frame

ZONES = [(1, "A", "Airport"), (2, "B", "Bridge")]


def trip(year, month, day, zone=1, fare=20.0):
    return ("HV0003", datetime(year, month, day, 9), zone, 2, 3.0, fare, 1.0, "N", year, month)


def write_month(spark, folder, year, month, days, types=None):
    """One monthly file without year and month; older files have other types and no tips."""
    table = trips_frame(spark, [trip(year, month, d) for d in days]).drop("year", "month")
    if types == "old":
        table = table.drop("tips").selectExpr("* EXCEPT (PULocationID, DOLocationID)", "int(PULocationID) PULocationID", "double(DOLocationID) DOLocationID")
    table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/fhvhv_tripdata_{year}-{month:02d}.parquet")


def counts(trips):
    return {(r.year, r.month): r["count"] for r in trips.groupBy("year", "month").count().collect()}


def test_history_follows_single_files(spark, tmp_path):
    folder, lake = str(tmp_path / "in"), Lake(str(tmp_path / "lake"))
    zones = load_zones(spark, spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string"))
    write_month(spark, folder, 2021, 1, [1, 2], "old")
    write_month(spark, folder, 2021, 2, [3], "old")
    write_month(spark, folder, 2024, 1, [1, 2, 3, 3])
    found = history.clean_full_history(spark, folder, zones, lake)
    assert counts(found) == {(2021, 1): 2, (2021, 2): 1, (2024, 1): 3}
    assert {(r.total_fare, r.DOLocationID) for r in found.where("year = 2021").collect()} == {(20.0, 2)}
    published = {r.mart: (r.rows, r.trips) for r in history.publish_marts(spark, folder, zones, lake).collect()}
    assert published["platform_by_year"] == (2, 6) and published["top_zones_by_month"] == (3, 6)

    assert history.bring_up_to_date(spark, folder, zones, lake) == []
    write_month(spark, folder, 2021, 2, [3, 4, 5])
    assert history.bring_up_to_date(spark, folder, zones, lake) == [(2021, 2)]
    published = {r.mart: r.trips for r in history.publish_marts(spark, folder, zones, lake).collect()}
    assert published["platform_by_year"] == published["demand_by_hour"] == published["borough_stats"] == 8


def test_month_that_left_the_folder_leaves_the_marts(spark, tmp_path):
    first, second, lake = str(tmp_path / "a"), str(tmp_path / "b"), Lake(str(tmp_path / "lake"))
    zones = load_zones(spark, spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string"))
    write_month(spark, first, 2023, 5, [1])
    write_month(spark, first, 2024, 5, [1, 2])
    write_month(spark, second, 2024, 5, [1, 2])
    history.publish_marts(spark, first, zones, lake)
    history.publish_marts(spark, second, zones, lake)
    assert counts(read_processed(spark, lake.processed)) == {(2024, 5): 2}
    assert [(r.year, r.total_trips) for r in read_mart(spark, lake.output, "platform_by_year").collect()] == [(2024, 2)]


def test_unreadable_or_nameless_files_fail(spark, tmp_path):
    folder, lake = str(tmp_path / "in"), Lake(str(tmp_path / "lake"))
    zones = load_zones(spark, spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string"))
    write_month(spark, folder, 2024, 1, [1])
    (tmp_path / "in" / "fhvhv_tripdata_2024-02.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        history.clean_full_history(spark, folder, zones, lake)
    trips_frame(spark, [trip(2024, 1, 1)]).write.parquet(str(tmp_path / "other" / "trips"))
    with pytest.raises(ValueError, match="no period"):
        history.clean_full_history(spark, str(tmp_path / "other"), zones, lake)


def write_tables(spark, folder, trips, early=()):
    trips_frame(spark, trips).write.mode("overwrite").parquet(f"{folder}/trip_records.parquet")
    trips_frame(spark, list(early)).write.mode("overwrite").parquet(f"{folder}/early_trip_records.parquet")
    spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string").write.mode("overwrite").parquet(f"{folder}/zone_lookup.parquet")


def objects(spark, folder, rows):
    table = spark.createDataFrame([(p, 10, datetime(2025, 1, day)) for p, day in rows], "path string, size_bytes long, modified_at timestamp_ntz")
    table.write.mode("overwrite").parquet(f"{folder}/lake_objects.parquet")


def test_redone_months_stay_out_of_the_reports(spark, tmp_path, lake_root):
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, [trip(2024, 1, 1), trip(2024, 1, 2), trip(2025, 1, 1)], [trip(2021, 3, 1)])
    objects(spark, folder, [
        ("processed/year=2021/month=03/chunk.parquet", 1),  # stopped
        ("raw/year=2024/month=01/a.parquet", 5), ("processed/year=2024/month=1/_SUCCESS.x", 4),  # stale
        ("raw/year=2025/month=1/a.parquet", 5), ("processed/year=2025/month=1/_SUCCESS", 5),  # equal times aren't
        ("raw/year=2023/month=1/a.parquet", 6), ("processed/year=2023/month=01/_SUCCESS", 2),  # stale, without a source
    ])
    before = counts(jobs.clean_trips(spark, folder)), jobs.platform_by_year(spark, folder).collect()
    assert [(r.year, r.month) for r in jobs.resume_stopped_periods(spark, folder).collect()] == [(2021, 3)]
    redone = jobs.reprocess_stale_periods(spark, folder).collect()
    assert [(r.year, r.month, r.clean_rows, r.raw_modified_at.day, r.processed_at.day) for r in redone] == [(2023, 1, None, 6, 2), (2024, 1, 2, 5, 4)]
    assert counts(read_processed(spark, lake_for(spark, folder).history.processed)) == {(2021, 3): 1, (2024, 1): 2}
    assert (counts(jobs.clean_trips(spark, folder)), jobs.platform_by_year(spark, folder).collect()) == before


def test_months_that_left_the_source_leave_the_reports(spark, tmp_path, lake_root):
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, [trip(2024, 1, 1), trip(2025, 1, 1)])
    assert [r.year for r in jobs.platform_by_year(spark, folder).collect()] == [2024, 2025]
    write_tables(spark, folder, [trip(2024, 1, 1)])
    assert jobs.read_processed_period(spark, folder, 2024, 1).count() == 1  # a look at one month doesn't hide the change
    assert [r.year for r in jobs.platform_by_year(spark, folder).collect()] == [2024]
    assert counts(jobs.clean_trips(spark, folder)) == {(2024, 1): 1}


def test_forced_run_takes_the_rows_of_today(spark, tmp_path, lake_root):
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, [trip(2024, 1, d) for d in range(1, 20)])
    run = lambda **how: tuple(jobs.run_period(spark, folder, 2024, 1, **how).first())[2:4]
    assert run() == (19, 19)
    write_tables(spark, folder, [trip(2024, 1, d) for d in range(1, 8)])
    assert run(force=True) == (7, 7) and counts(jobs.clean_trips(spark, folder)) == {(2024, 1): 7}


def test_only_changed_months_are_summed_again(spark, tmp_path, lake_root):
    from ridelake.plans import summaries
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, [trip(2024, m, 1) for m in (1, 2, 3)])
    jobs.platform_by_year(spark, folder)
    lake = lake_for(spark, folder)
    assert summaries.months_behind(spark, lake) == []
    write_tables(spark, folder, [trip(2024, m, 1) for m in (1, 2, 3)] + [trip(2024, 2, 9)])
    jobs.read_processed_period(spark, folder, None, None)
    assert summaries.months_behind(spark, lake) == [(2024, 2)]
    assert [r.total_trips for r in jobs.platform_by_year(spark, folder).collect()] == [4]


def test_removable_objects_leave_one_file_for_each_mart(spark):
    rows = [("output/a/1.parquet", 1), ("output/a/2.parquet", 3), ("output/a/3.parquet", 3), ("output/a/_SUCCESS", 9), ("output/b/1.parquet", 1),
            ("output/a/_temporary/0/x.parquet", 9), ("processed/year=2024/month=1/_temporary/x.crc", 1), ("raw/my_temporary/x", 1), ("output/a/deep/x.parquet", 1)]
    listing = spark.createDataFrame([(p, 10, datetime(2025, 1, d)) for p, d in rows], "path string, size_bytes long, modified_at timestamp_ntz")
    found = lake_ops.removable_objects(listing)
    assert {r.path: r.reason for r in found.collect()} == {
        "output/a/1.parquet": "superseded", "output/a/2.parquet": "superseded",
        "output/a/_temporary/0/x.parquet": "leftover", "processed/year=2024/month=1/_temporary/x.crc": "leftover"}
    assert lake_ops.removable_objects(listing.join(found, "path", "left_anti")).isEmpty()


def test_json_logs_count_only_when_whole(spark):
    entry = {"filename": 'a "quoted" \\ [name]\né', "year": 2024, "month": 1, "file_size_mb": 3, "status": None, "note": "x"}
    good = [json.dumps([entry]), "\n " + json.dumps([entry, entry], indent=1, ensure_ascii=False) + "\n", "[]"]
    bad = ["", " ", "{}", "null", json.dumps([entry])[:-1], "[{}] x", "[{}][{}]", "[{}],[{}]", '[{}],"b":1', "[{},]", json.dumps(entry)]
    table = spark.createDataFrame([(str(i), b) for i, b in enumerate(good + bad)], "path string, body string")
    found = {int(r.path): r.entries for r in parse_json_logs(table).collect()}
    assert [len(found[i]) for i in range(3)] == [1, 2, 0] and all(found[i] is None for i in range(3, len(found)))
    assert {(e.filename, e.file_size_mb, e.duration_s, e.status) for i in range(2) for e in found[i]} == {(entry["filename"], 3.0, None, None)}


def test_load_log_comes_back_unchanged_with_older_logs(spark, tmp_path, lake_root):
    folder = data_dir("odd")
    found = jobs.ingest_log_json_round_trip(spark, folder).collect()
    older = [r.body for r in spark.read.parquet(os.path.join(folder, "old_ingest_logs.parquet")).collect()]
    entries = 0
    for body in older:
        try:
            entries += len(json.loads(body))
        except ValueError:
            continue
    own = jobs.read_ingest_log(spark, folder).collect()
    assert len(found) == len(own) + entries
    key = lambda r: tuple(map(str, r))
    rest = sorted(map(key, found))
    for row in map(key, own):
        rest.remove(row)
    assert len(rest) == entries


def test_jobs_take_the_parameters_of_the_views(spark, tmp_path, lake_root):
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, [trip(2024, 1, 1), trip(2024, 1, 2), trip(2024, 1, 3, zone=2)])
    assert [r.pickup_zone for r in jobs.period_top_zones(spark, folder, 2024, 1, k=1).collect()] == ["Airport"]
    assert jobs.period_kpis(spark, folder, 2024, month=7).first().total_trips == 3
    assert jobs.hourly_demand_for_platforms(spark, folder, year=1999, month=7).first().trips == 3
    log = jobs.valid_periods(spark, data_dir("sf0.001"), first_year=2023, last_year=2024, as_of=(2024, 2)).collect()
    assert log and all((2023, 1) <= (r.year, r.month) <= (2024, 2) for r in log)
