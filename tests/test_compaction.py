"""Merging the files of processed months. All trips are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from ridelake import jobs
from ridelake.plans import compaction, freshness
from ridelake.sources.layers import done_periods, lake_for, read_processed
from ridelake.sources.schemas import PROCESSED_TRIP_SCHEMA
from tests.conftest import data_dir


def trips(spark, first, n, month):
    rows = [{"pickup_datetime": datetime(2024, month, 1) + timedelta(minutes=first + i), "platform": "Uber", "year": 2024, "month": month} for i in range(n)]
    return spark.createDataFrame([tuple(r.get(c) for c in PROCESSED_TRIP_SCHEMA.fieldNames()) for r in rows], PROCESSED_TRIP_SCHEMA)


def stamps(root):
    return {str(p): os.stat(p).st_mtime_ns for p in Path(root).rglob("*.parquet")}


@pytest.mark.parametrize("folder", ["lake", "a lake+100%"])
def test_months_get_as_few_files_as_possible(spark, tmp_path, folder):
    root = str(tmp_path / folder)
    write = lambda df, month, parts: df.drop("year", "month").repartition(parts).write.mode("append").parquet(f"{root}/year=2024/month={month}")
    write(trips(spark, 0, 23, 1), "1", 4)
    write(trips(spark, 23, 7, 1), "01", 3)
    write(trips(spark, 0, 10, 2), "2", 1)  # exactly one full file
    write(trips(spark, 0, 21, 3), "3", 6)
    write(trips(spark, 0, 4, 4), "04", 1)
    write(trips(spark, 0, 0, 5), "5", 1)
    before, old = sorted(read_processed(spark, root).collect(), key=str), stamps(root)
    assert compaction.compact_months(spark, root, most=10) == [(2024, 1), (2024, 3), (2024, 4)]
    assert sorted(read_processed(spark, root).collect(), key=str) == before
    assert [tuple(r) for r in compaction.files_by_month(spark, root).collect()] == [(2024, 1, 30, 3), (2024, 2, 10, 1), (2024, 3, 21, 3), (2024, 4, 4, 1)]
    new = stamps(root)
    assert {p for p in old if new.get(p) == old[p]} == {p for p in old if "month=2/" in p or "month=5/" in p}
    assert not [p for p in new if "month=0" in p]
    assert {(2024, m) for m in range(1, 6)} <= done_periods(spark, root)
    assert compaction.compact_months(spark, root, most=10) == [] and stamps(root) == new


def test_reports_stay_the_same_even_if_a_rewrite_stops(spark, lake_root):
    tables = data_dir("sf0.001")
    trips_before = sorted(jobs.clean_trips(spark, tables).collect(), key=str)
    lake = lake_for(spark, tables)
    part = read_processed(spark, lake.processed).where("year = 2024 AND month = 3").drop("year", "month").repartition(5)
    with pytest.raises(RuntimeError), freshness.rewriting(spark, lake):
        part.write.mode("append").parquet(f"{lake.processed}/year=2024/month=03")  # now every trip is there twice
        raise RuntimeError("stopped")
    read = lambda: sorted(jobs.read_processed_period(spark, tables, None, None).collect(), key=str)
    assert read() == trips_before
    first = jobs.compact_processed_months(spark, tables).collect()
    assert all(r.files == 1 for r in first) and sum(r.trips for r in first) == len(trips_before)
    assert read() == trips_before
    files = stamps(lake.processed)
    assert jobs.compact_processed_months(spark, tables).collect() == first and stamps(lake.processed) == files
