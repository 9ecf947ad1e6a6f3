"""The whole history of trips, from every monthly file of any layout, in a lake of its own.

The lake remembers which files each month was built from. Only months whose files changed are read again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import lake as lake_ops
from ridelake.operators.marts import MART_BUILDERS
from ridelake.plans.freshness import catalogue_digest
from ridelake.plans.periods import period_filter
from ridelake.plans.pipeline import clean_and_write, processed_counts
from ridelake.plans.summaries import refresh_marts
from ridelake.sources import files
from ridelake.sources.layers import Lake, done_periods, read_mart, read_processed
from ridelake.sources.readers import PERIOD_IN_PATH, parse_json_logs, read_ingest_log, scan_trips, typed_ingest_log
from ridelake.sources.schemas import RAW_TRIP_SCHEMA

log = logging.getLogger(__name__)

_STATE = "year INT, month INT, files STRING"


def monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet files below a folder with the period that their path names: path, length, modificationTime, year, month."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(folder).select("path", "length", "modificationTime"))
    return found.withColumns({c: F.regexp_extract("path", PERIOD_IN_PATH, i).try_cast("int") for i, c in enumerate(["year", "month"], 1)})


def bring_up_to_date(spark: SparkSession, folder: str, zones: DataFrame, lake: Lake) -> list[tuple[int, int]]:
    """Clean and write the months whose files are new, replaced or gone since the last call; returns them.

    Each file's path names its period; a file whose path doesn't raises ValueError. Files may differ in
    their columns and types. One that can't be read fails the call, and its month stays as it was.
    """
    found = monthly_files(spark, folder)
    catalogue = catalogue_digest(zones)
    of_file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    now = {(r.year, r.month): f"{r.n}:{r.files}/{catalogue}" for r in
           found.groupBy("year", "month").agg(F.count("*").alias("n"), F.sum(of_file).alias("files")).collect()}
    if any(None in period for period in now):
        nameless = [r.path for r in found.where("year IS NULL OR month IS NULL").limit(5).collect()]
        raise ValueError(f"no period in the names of {nameless}")
    state = f"{lake.root}/metadata/monthly_files"
    known = {}
    if files.any_match(spark, f"{state}/*.parquet"):
        known = {(r.year, r.month): r.files for r in spark.read.schema(_STATE).parquet(state).collect()}
    done = done_periods(spark, lake.processed)
    changed = sorted(p for p in now if p not in done or known.get(p) != now[p])
    gone = sorted(set(known) - set(now))
    if changed:
        paths = [r.path for r in found.where(period_filter(changed)).select("path").collect()]
        clean_and_write(spark, scan_trips(spark, folder, only=paths), zones, lake.processed, changed)
    if gone:
        clean_and_write(spark, spark.createDataFrame([], RAW_TRIP_SCHEMA), zones, lake.processed, gone)
    if changed or gone:
        (spark.createDataFrame([(*p, f) for p, f in sorted(now.items())], _STATE).coalesce(1)
         .write.mode("overwrite").parquet(state))
    return changed + gone


def clean_full_history(spark: SparkSession, folder: str, zones: DataFrame, lake: Lake) -> DataFrame:
    """Cleaned trips of every monthly file in a folder, read from the lake's processed layer."""
    bring_up_to_date(spark, folder, zones, lake)
    return read_processed(spark, lake.processed)


def publish_marts(spark: SparkSession, folder: str, zones: DataFrame, lake: Lake) -> DataFrame:
    """The four marts over every monthly file, kept current: mart, its rows and the sum of its trips."""
    bring_up_to_date(spark, folder, zones, lake)
    refresh_marts(spark, lake)
    reports = [read_mart(spark, lake.output, name) for name in MART_BUILDERS]
    totals = [report.agg(F.lit(name).alias("mart"), F.count("*").alias("rows"),
                         F.coalesce(F.sum("total_trips" if "total_trips" in report.columns else "trips"), F.lit(0)).alias("trips"))
              for name, report in zip(MART_BUILDERS, reports)]
    out = totals[0]
    for total in totals[1:]:
        out = out.unionByName(total)
    return out


def reprocess_stale_periods(spark: SparkSession, listing: DataFrame, raw: DataFrame, zones: DataFrame, lake: Lake) -> DataFrame:
    """Redo the months whose raw file was replaced after they were processed, and report their new row counts.

    A month without rows in ``raw`` keeps its output and its old marker, and counts as NULL. Other months
    aren't touched.
    """
    stale = lake_ops.stale_periods(listing)
    periods = [(r.year, r.month) for r in stale.select("year", "month").collect()]
    redone = clean_and_write(spark, raw, zones, lake.processed, periods, close_missing=False) if periods else {}
    counts = processed_counts(spark, lake.processed, sorted(redone)) if redone else {}
    rows = spark.createDataFrame([(*p, n) for p, n in counts.items()], "year INT, month INT, clean_rows BIGINT")
    return (stale.join(F.broadcast(rows), ["year", "month"], "left")
            .select("year", "month", "raw_modified_at", "processed_at", "clean_rows").orderBy("year", "month"))


def load_log_history(spark: SparkSession, current: DataFrame, older: DataFrame, lake: Lake) -> DataFrame:
    """The current load log and older ones as one typed history, repeats kept.

    The current log is written as JSON Lines, to which later loads can append, and read back. ``older`` holds
    the path and the text (``body``) of older logs, each one JSON array. A text that isn't complete and valid
    gives no rows; its path goes to the table ``metadata/unreadable_logs``.
    """
    written = f"{lake.root}/metadata/load_log_history"
    current.write.mode("overwrite").json(written)
    parsed = parse_json_logs(older)
    unreadable = f"{lake.root}/metadata/unreadable_logs"
    parsed.where("entries IS NULL").select("path").write.mode("overwrite").parquet(unreadable)
    names = spark.read.parquet(unreadable)
    if not names.isEmpty():
        log.warning("%d older load logs can't be read, such as %s; all are named in %s",
                    names.count(), [r.path for r in names.limit(5).collect()], unreadable)
    entries = parsed.select(F.explode("entries").alias("entry")).where("entry IS NOT NULL").select("entry.*")
    return typed_ingest_log(read_ingest_log(spark, written).unionByName(entries))
