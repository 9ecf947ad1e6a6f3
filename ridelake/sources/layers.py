"""The lake's layers: raw, processed (with per-period completion markers) and marts.

Layout under a lake root::

    raw/year=Y/month=M/*.parquet            landed monthly files, all columns
    processed/year=Y/month=M/*.parquet      cleaned trips
    processed/year=Y/month=M/_SUCCESS       written after the period's data commits
    summary/year=Y/month=M/*.parquet        counts and sums that the marts are built from
    output/<mart>/*.parquet                 one file per mart
    metadata/ingest_log/*.json              JSON Lines load log
    models/<name>/                          fitted models
    history/                                the same layers over every monthly file, apart from the reports

Months are written without a leading zero; readers accept both spellings.
"""

from __future__ import annotations

import hashlib
import logging
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources import files
from ridelake.sources.readers import cast_to_schema, empty
from ridelake.sources.schemas import MART_SCHEMAS, PROCESSED_TRIP_SCHEMA

log = logging.getLogger(__name__)

MARKER = "_SUCCESS"
MAX_RECORDS_PER_FILE = 1_000_000
_PERIOD_RE = re.compile(r"/year=(\d+)/month=(\d+)/[^/]*$")


@dataclass(frozen=True)
class Lake:
    """Paths of one lake."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def ingest_log(self) -> str:
        return f"{self.root}/metadata/ingest_log"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def history(self) -> Lake:
        """A lake of its own for months that don't come from the reports' source."""
        return Lake(f"{self.root}/history")

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def lake_for(spark: SparkSession, tables_dir: str) -> Lake:
    """The lake that jobs over ``tables_dir`` use in this application.

    Lakes live under ``ridelake.lake.root`` when it is set, otherwise under a
    per-application folder in the shared ``spark.checkpoint.dir``; each input
    folder gets its own lake there.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    root = spark.conf.get("ridelake.lake.root", None)
    if not root:
        root = f"{shared_dir(spark)}/ridelake/{spark.sparkContext.applicationId}"
    return Lake(f"{root.rstrip('/')}/lake-{tag}")


def period_dirs(root: str, year: int, month: int) -> list[str]:
    """Both spellings of a period's folder (``month=1`` and ``month=01``)."""
    dirs = [f"{root}/year={year}/month={month}"]
    if month < 10:
        dirs.append(f"{root}/year={year}/month={month:02d}")
    return dirs


def marker_times(spark: SparkSession, root: str) -> dict[tuple[int, int], int]:
    """Each period whose completion marker is present, with the time (ms) of its latest marker."""
    out: dict[tuple[int, int], int] = {}
    for path, stamp in files.times(spark, f"{root}/year=*/month=*/{MARKER}*"):
        m = _PERIOD_RE.search(path)
        if m:
            period = int(m.group(1)), int(m.group(2))
            out[period] = max(stamp, out.get(period, stamp))
    return out


def done_periods(spark: SparkSession, processed_root: str) -> set[tuple[int, int]]:
    """Periods whose completion marker is present."""
    return set(marker_times(spark, processed_root))


def write_processed(spark: SparkSession, trips: DataFrame, processed_root: str,
                    periods: list[tuple[int, int]],
                    max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Replace the listed periods of the processed layer with ``trips``."""
    write_periods(spark, trips.select(*PROCESSED_TRIP_SCHEMA.fieldNames()), processed_root, periods, max_records_per_file)


def write_periods(spark: SparkSession, data: DataFrame, root: str, periods: list[tuple[int, int]],
                  max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Replace the listed periods of a layer that is stored by year and month.

    Nothing is deleted by hand: Spark's overwrite replaces folders. Several
    periods are written with dynamic partition overwrite, which swaps in each
    period that has rows at commit (its old files and old marker go with the
    old folder) and leaves every other period untouched; a single period is
    overwritten in its own folder. Listed periods that received no fresh file
    (they cleaned to zero rows, or sit under the other month spelling) are
    then overwritten with an empty file. Each period's completion marker is
    written last, so a crash leaves a period pending, never falsely done.
    Readers keep seeing a period's old rows until its new rows commit.
    """
    periods = sorted(set(periods))
    started = files.stamp(spark, root)

    def writer(df: DataFrame):
        return (df.write.mode("overwrite")
                .option("maxRecordsPerFile", max_records_per_file)
                .option("compression", "snappy"))

    if len(periods) == 1:
        # One period goes straight to its own folder, so per-period jobs may run concurrently.
        writer(data.drop("year", "month")).parquet(period_dirs(root, *periods[0])[0])
    else:
        (writer(data).option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(root))
    nothing = spark.createDataFrame([], data.drop("year", "month").schema)

    def settle(period):
        canonical, *other_spellings = period_dirs(root, *period)
        if files.newest_data_file(spark, canonical) < started:
            writer(nothing).parquet(canonical)
        for d in other_spellings:
            if files.exists(spark, d) and files.newest_data_file(spark, d) < started:
                writer(nothing).parquet(d)
        files.touch(spark, f"{canonical}/{MARKER}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(settle, periods))


def replace_in_place(spark: SparkSession, data: DataFrame, root: str, periods: list[tuple[int, int]]) -> None:
    """Replace periods of a layer with ``data`` that is read from that same layer and has rows of each of them.

    The partitions of ``data`` become the files. Spark writes all of them aside and swaps the folders in at
    commit. Folders under the other month spelling are then emptied, and the completion markers written last.
    """
    (data.write.mode("overwrite").option("compression", "snappy").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(root))
    nothing = spark.createDataFrame([], "trips INT, part INT")
    for period in periods:
        canonical, *other_spellings = period_dirs(root, *period)
        for d in other_spellings:
            if files.exists(spark, d):  # a partitioned write without rows leaves no file
                (nothing.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
                 .partitionBy("part").parquet(d))
        files.touch(spark, f"{canonical}/{MARKER}")


def read_processed(spark: SparkSession, processed_root: str,
                   year: int | None = None, month: int | None = None) -> DataFrame:
    """Processed trips of one period, or of every period when either argument is None.

    Only ``.parquet`` files count; finding none raises ``FileNotFoundError``.
    The period filter prunes partitions, so only that period's files are read.
    """
    one = year is not None and month is not None
    if one:
        spellings = f"{{{month},{month:02d}}}" if month < 10 else str(month)
        pattern = f"{processed_root}/year={year}/month={spellings}/*.parquet"
    else:
        pattern = f"{processed_root}/year=*/month=*/*.parquet"
    if not files.any_match(spark, pattern):
        raise FileNotFoundError(f"no processed Parquet files match {pattern}")
    df = (spark.read.schema(PROCESSED_TRIP_SCHEMA)
          .option("basePath", processed_root)
          .option("pathGlobFilter", "*.parquet")
          .parquet(processed_root))
    if one:
        df = df.where((F.col("year") == year) & (F.col("month") == month))
    return df.select(*PROCESSED_TRIP_SCHEMA.fieldNames())


def write_mart(mart: DataFrame, output_root: str, name: str, order=()) -> str:
    """Replace a mart with one Parquet file under its name; a re-run never doubles rows.

    The aggregated rows are moved to one partition by a small exchange (the
    aggregation itself stays parallel) and sorted there by ``order``, given as
    (column, ascending) pairs.
    """
    path = f"{output_root}/{name}"
    single = mart.repartition(1)
    if order:
        single = single.sortWithinPartitions(*[c for c, _ in order], ascending=[a for _, a in order])
    single.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def mart_is_current(spark: SparkSession, output_root: str, name: str, processed_root: str) -> bool:
    """True when a stored mart is at least as new as every processed period's marker."""
    built = files.newest_data_file(spark, f"{output_root}/{name}")
    return built >= 0 and built >= files.newest_match(spark, f"{processed_root}/year=*/month=*/{MARKER}*")


def read_mart(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A stored mart; a missing mart gives an empty table with the mart's schema."""
    path = f"{output_root}/{name}"
    schema = MART_SCHEMAS[name]
    if not files.any_match(spark, f"{path}/*.parquet"):
        log.warning("mart %s has not been built at %s; no figures to show", name, path)
        return empty(spark, schema)
    return cast_to_schema(spark.read.parquet(path), schema)
