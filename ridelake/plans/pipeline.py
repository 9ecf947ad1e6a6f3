"""End-to-end lake jobs built from the operators and the storage layers.

Periods (year, month) are the unit of loading, skipping and retrying. The
per-period bookkeeping that reaches the driver (row counts per period,
statuses) is bounded by the number of months, never by the number of trips.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import lake as lake_ops
from ridelake.operators.cleaning import CLEAN_TRIPS_SQL, clean_trips
from ridelake.operators.marts import (
    BOROUGH_STATS_SQL,
    DEMAND_BY_HOUR_SQL,
    PLATFORM_BY_YEAR_SQL,
    TOP_ZONES_BY_MONTH_SQL,
)
from ridelake.plans.periods import period_counts, period_filter
from ridelake.plans.summaries import refresh_marts
from ridelake.sources import files
from ridelake.sources.layers import (
    Lake,
    done_periods,
    period_dirs,
    read_processed,
    write_processed,
)
from ridelake.sources.readers import cast_to_schema, read_ingest_log
from ridelake.sources.schemas import INGEST_LOG_SCHEMA, RAW_TRIP_SCHEMA

log = logging.getLogger(__name__)

# Raw rows per de-duplication and write task of the processed layer.
ROWS_PER_BUCKET = 1_000_000
DEFAULT_WORKERS = 4


def clean_and_write(spark: SparkSession, raw: DataFrame, zones: DataFrame, processed_root: str,
                    periods: list[tuple[int, int]] | None = None, close_missing: bool = True,
                    counts: dict[tuple[int, int], int] | None = None) -> dict[tuple[int, int], int]:
    """Clean raw trips and replace their periods in the processed layer.

    Returns the raw row count of each written period. Periods listed but
    absent from ``raw`` are written empty (old output replaced, marker set),
    or left alone without ``close_missing``. ``counts`` gives the raw rows of
    each period if they are known, which saves a scan.
    """
    if periods is not None:
        raw = raw.where(period_filter(periods))
        counts = counts and {p: n for p, n in counts.items() if p in periods}
    counts = period_counts(raw) if counts is None else counts
    targets = sorted(set(counts) | set(periods or [] if close_missing else []))
    if not targets:
        return counts
    buckets = {p: max(1, math.ceil(n / ROWS_PER_BUCKET)) for p, n in counts.items()}
    write_processed(spark, clean_trips(raw, zones, buckets), processed_root, targets)
    return counts


def processed_counts(spark: SparkSession, processed_root: str,
                     periods: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Rows of the processed layer per listed period (0 for an empty period)."""
    try:
        trips = read_processed(spark, processed_root)
    except FileNotFoundError:
        return {p: 0 for p in periods}
    found = period_counts(trips.where(period_filter(periods)))
    return {p: found.get(p, 0) for p in periods}


def _log_record(year: int, month: int, size_bytes: int, seconds: float, status: str) -> tuple:
    stamp = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")
    return (f"fhvhv_tripdata_{year}-{month:02d}.parquet", year, month,
            round(size_bytes / (1024.0 * 1024.0), 6), round(seconds, 3), status, stamp)


def append_ingest_log(spark: SparkSession, ingest_log_dir: str, records: list[tuple]) -> None:
    """Append load attempts to the JSON Lines log (one small file per run)."""
    if records:
        (spark.createDataFrame(records, INGEST_LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(ingest_log_dir))


def land_raw_months(spark: SparkSession, source: DataFrame, raw_listing: DataFrame, lake: Lake,
                    periods: list[tuple[int, int]] | None = None,
                    workers: int = DEFAULT_WORKERS) -> DataFrame:
    """Copy each source period into the raw layer unless the listing already has it.

    Every column and row of a landed period is copied unchanged, into
    ``raw/year=Y/month=M/``. Each attempt is logged (UTC time, size, duration,
    status); a failed period is logged as ERROR and the others continue. A
    period present in the listing, or landed here by an earlier run, is never
    rewritten; it is logged as SKIPPED. The report follows the listing alone.
    """
    if periods is not None:
        source = source.where(period_filter(periods))
    counts = period_counts(source)
    present = {(r["year"], r["month"]) for r in lake_ops.raw_periods(raw_listing).collect()}
    landed_before = {p for p in counts if any(files.newest_data_file(spark, d) >= 0 for d in period_dirs(lake.raw, *p))}
    todo = sorted(p for p in counts if p not in present and p not in landed_before)

    def land(period):
        y, m = period
        target = period_dirs(lake.raw, y, m)[0]
        start = time.monotonic()
        try:
            (source.where((F.col("year") == y) & (F.col("month") == m)).drop("year", "month")
             .write.mode("overwrite").option("compression", "snappy").parquet(target))
            return period, _log_record(y, m, files.total_size(spark, target),
                                       time.monotonic() - start, "SUCCESS")
        except Exception as exc:  # one bad month must not stop the others
            log.error("landing %s-%02d failed: %s", y, m, exc)
            return period, _log_record(y, m, 0, time.monotonic() - start, "ERROR")

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        outcomes = dict(pool.map(land, todo))
    outcomes |= {p: _log_record(p[0], p[1], 0, 0.0, "SKIPPED") for p in counts if p not in todo}
    append_ingest_log(spark, lake.ingest_log, [outcomes[p] for p in sorted(counts)])
    rows = []
    for p in sorted(counts):
        if p in present:
            rows.append((p[0], p[1], "skipped", 0))
        elif outcomes[p][5] != "ERROR":
            rows.append((p[0], p[1], "landed", counts[p]))
        else:
            rows.append((p[0], p[1], "error", 0))
    return spark.createDataFrame(rows, "year INT, month INT, action STRING, rows BIGINT")


def read_raw_layer(spark: SparkSession, raw_root: str,
                   periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Landed raw trips (partition folders give year and month), typed to the trip schema."""
    df = (spark.read.option("basePath", raw_root).option("pathGlobFilter", "*.parquet")
          .parquet(raw_root))
    if periods is not None:
        df = df.where(period_filter(periods))
    return cast_to_schema(df, RAW_TRIP_SCHEMA)


def backfill_months(spark: SparkSession, raw: DataFrame, zones: DataFrame, processed_root: str,
                    periods: list[tuple[int, int]] | None = None, force: bool = False,
                    workers: int = DEFAULT_WORKERS, redo: Collection[tuple[int, int]] = ()) -> DataFrame:
    """Clean and write a list of periods, one outcome row per distinct period.

    Done periods (marker present) are left untouched unless ``force`` or listed in ``redo``. All
    pending periods are first written in one job; if that fails, each period
    is retried on its own so a failing month cannot sink the rest. A failed
    period keeps no marker and stays pending.
    """
    if periods is None:
        periods = sorted(period_counts(raw.select("year", "month")))
    periods = sorted(set(periods))
    done = done_periods(spark, processed_root)
    todo = [p for p in periods if force or p not in done or p in redo]
    status = {p: "SUCCESS" for p in periods}
    if todo:
        try:
            clean_and_write(spark, raw, zones, processed_root, todo)
        except Exception as exc:
            log.warning("batch backfill failed (%s); retrying period by period", exc)

            def one(period):
                try:
                    clean_and_write(spark, raw, zones, processed_root, [period])
                    return period, "SUCCESS"
                except Exception as err:  # isolate the failing month
                    log.error("period %s-%02d failed: %s", period[0], period[1], err)
                    return period, "ERROR"

            with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
                status.update(dict(pool.map(one, todo)))
    ok = [p for p in periods if status[p] == "SUCCESS"]
    rows_by_period = processed_counts(spark, processed_root, ok) if ok else {}
    rows = [(y, m, status[(y, m)], rows_by_period.get((y, m)) if status[(y, m)] == "SUCCESS" else None)
            for y, m in periods]
    return spark.createDataFrame(rows, "year INT, month INT, status STRING, rows BIGINT")


def resume_stopped_periods(spark: SparkSession, listing: DataFrame, raw: DataFrame,
                           zones: DataFrame, processed_root: str) -> DataFrame:
    """Report periods that stopped part-way and rebuild them from raw.

    Stale files of each stopped period are removed before it is rewritten,
    and its completion marker is written last; completed periods are not
    touched. A period without any raw rows stays as it is, still pending.
    """
    report = lake_ops.stopped_periods(listing)
    stopped = [(r["year"], r["month"]) for r in report.select("year", "month").collect()]
    if stopped:
        clean_and_write(spark, raw, zones, processed_root, stopped, close_missing=False)
    return report


def run_period(spark: SparkSession, source: DataFrame, zones: DataFrame, lake: Lake,
               year: int, month: int, force: bool = False,
               as_of: tuple[int, int] | None = None) -> DataFrame:
    """One month end to end: land, clean and write, rebuild the marts, report.

    The period is validated before anything is written. Landing consults a
    live listing of the lake; cleaning is skipped for a done period unless
    ``force``. It takes the rows that the source holds now; only a month that
    left the source is cleaned from its landed file. Any failed stage raises.
    """
    if not lake_ops.is_valid_period(year, month, as_of=as_of):
        raise ValueError(f"period {year}-{month:02d} is not a loadable month")
    period = [(year, month)]
    folders = period_dirs(lake.raw, year, month) + period_dirs(lake.processed, year, month)
    listing = files.list_objects(spark, lake.root, folders)  # the month's own files, however large the lake
    landed = land_raw_months(spark, source, listing, lake, period).collect()
    if any(r["action"] == "error" for r in landed):
        raise RuntimeError(f"landing {year}-{month:02d} failed")
    if all(files.newest_data_file(spark, d) < 0 for d in period_dirs(lake.raw, year, month)):
        raise FileNotFoundError(f"no trip file for {year}-{month:02d}: none to land, none in the raw layer")
    raw_rows = period_counts(source.where(period_filter(period)).select("year", "month"))
    if force or (year, month) not in done_periods(spark, lake.processed):
        raw = cast_to_schema(source, RAW_TRIP_SCHEMA) if raw_rows else read_raw_layer(spark, lake.raw, period)
        clean_and_write(spark, raw, zones, lake.processed, period)
    marts = refresh_marts(spark, lake).count()
    inventory = lake_ops.lake_inventory(files.list_objects(spark, lake.root, folders), (year, month), (year, month))
    for r in inventory.collect():
        log.info("lake %s %s-%02d: %s files, %.1f MB, complete=%s",
                 r["layer"], r["year"], r["month"], r["files"], r["size_mb"], r["complete"])
    clean_rows = processed_counts(spark, lake.processed, period)[(year, month)]
    return spark.createDataFrame(
        [(year, month, raw_rows.get((year, month), 0), clean_rows, int(marts))],
        "year INT, month INT, raw_rows BIGINT, clean_rows BIGINT, marts INT")


def ingest_log_of(spark: SparkSession, lake: Lake) -> DataFrame:
    """The lake's own load log (JSON Lines written by ``land_raw_months``)."""
    return read_ingest_log(spark, lake.ingest_log)


# Reference SQL (DuckDB) for the jobs' reports, over trip_records, zone_lookup and lake_objects.
LAND_RAW_MONTHS_SQL = f"""
WITH src AS (SELECT year, month, count(*) AS n FROM trip_records GROUP BY ALL),
present AS ({lake_ops.RAW_PERIODS_SQL})
SELECT s.year, s.month, CASE WHEN p.year IS NULL THEN 'landed' ELSE 'skipped' END AS action,
       CASE WHEN p.year IS NULL THEN s.n ELSE 0 END AS rows
FROM src s LEFT JOIN present p ON p.year = s.year AND p.month = s.month
"""

BACKFILL_MONTHS_SQL = f"""
WITH periods AS (SELECT DISTINCT year, month FROM trip_records),
kept AS (SELECT year, month, count(*) AS n FROM ({CLEAN_TRIPS_SQL}) GROUP BY ALL)
SELECT p.year, p.month, 'SUCCESS' AS status, coalesce(k.n, 0) AS rows
FROM periods p LEFT JOIN kept k ON k.year = p.year AND k.month = p.month
"""

REFRESH_MARTS_SQL = f"""
SELECT 'platform_by_year' AS mart, count(*) AS rows FROM ({PLATFORM_BY_YEAR_SQL})
UNION ALL SELECT 'demand_by_hour', count(*) FROM ({DEMAND_BY_HOUR_SQL})
UNION ALL SELECT 'borough_stats', count(*) FROM ({BOROUGH_STATS_SQL})
UNION ALL SELECT 'top_zones_by_month', count(*) FROM ({TOP_ZONES_BY_MONTH_SQL})
"""

RUN_PERIOD_SQL = f"""
SELECT 2024 AS year, 1 AS month,
       (SELECT count(*) FROM trip_records WHERE year = 2024 AND month = 1) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_TRIPS_SQL}) WHERE year = 2024 AND month = 1) AS clean_rows,
       4 AS marts
"""

READ_PROCESSED_PERIOD_SQL = f"""
SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE year = 2024 AND month = 1
"""
