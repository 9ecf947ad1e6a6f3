"""Streaming trip processing: clean arriving files, hourly demand, monthly ranking.

The cleaning stream keeps the processed layer itself as its de-duplication
state: each micro-batch is de-duplicated, then anti-joined (NULL-safe, on the
ten trip-key columns) against the rows already stored for the periods it
touches, and appended. A replayed batch after a crash finds its rows already
stored and adds nothing, so a restart neither loses nor repeats rows. No
unbounded key set is held in streaming state.

The downstream streams read the processed layer as a file stream; their
aggregation state is bounded by hours x platforms and by months x zones.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from ridelake.functions.expressions import period_start
from ridelake.operators.cleaning import CLEAN_TRIPS_SQL, enrich, keep_valid
from ridelake.operators.marts import rank_within_period
from ridelake.plans.periods import period_filter
from ridelake.sources import files
from ridelake.sources.layers import MARKER, MAX_RECORDS_PER_FILE, read_processed
from ridelake.sources.readers import scan_trips
from ridelake.sources.schemas import PROCESSED_TRIP_SCHEMA, TRIP_KEY_COLUMNS

LATE_TOLERANCE = "24 hours"
# Files in one micro-batch at most; the rest follow in the next ones.
FILES_PER_BATCH = 10_000
# Rows of a micro-batch for each task that writes a month.
ROWS_PER_TASK = 10_000_000
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def _processed_root(stream_root: str) -> str:
    return f"{stream_root}/processed"


def arriving_files(spark: SparkSession, source_dir: str, pattern: str,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The paths of arriving trip files as a stream; their content is not read here."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
            .option("maxFileAge", files.ANY_AGE).option("maxFilesPerTrigger", max_files_per_trigger)
            .load(source_dir).select("path"))


def append_files(arrived: DataFrame, source_dir: str, zones: DataFrame, processed_root: str) -> None:
    """Clean the trips of a batch of files, each with its own column types, and append the new ones."""
    paths = [r["path"] for r in arrived.collect()]
    if paths:
        append_new_trips(keep_valid(scan_trips(arrived.sparkSession, source_dir, paths)), zones, processed_root)


def append_new_trips(batch: DataFrame, zones: DataFrame, processed_root: str) -> None:
    """De-duplicate a batch against itself and the stored rows of its periods, then append."""
    spark = batch.sparkSession
    periods = [(r["year"], r["month"]) for r in batch.select("year", "month").distinct().collect()]
    if not periods:
        return
    unique = batch.dropDuplicates(TRIP_KEY_COLUMNS)
    try:
        stored = read_processed(spark, processed_root).where(period_filter(periods)).select(*TRIP_KEY_COLUMNS)
        same = reduce(lambda a, b: a & b, [unique[c].eqNullSafe(stored[c]) for c in TRIP_KEY_COLUMNS])
        unique = unique.join(stored, same, "left_anti")
    except FileNotFoundError:
        pass
    # One task per month and bucket of rows, so a large batch writes few files.
    buckets = max(1, math.ceil(batch.count() / ROWS_PER_TASK))
    bucket = F.pmod(F.xxhash64("pickup_datetime", "PULocationID", "DOLocationID"), F.lit(buckets))
    (enrich(unique, zones).select(*PROCESSED_TRIP_SCHEMA.fieldNames())
     .repartition("year", "month", bucket)
     .write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("compression", "snappy")
     .partitionBy("year", "month").parquet(processed_root))
    for y, m in periods:
        files.touch(spark, f"{processed_root}/year={y}/month={m}/{MARKER}")


def start_clean_trips_stream(spark: SparkSession, source_dir: str, pattern: str, zones: DataFrame,
                             stream_root: str, every: str | None = None,
                             max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start the cleaning stream; returns the running query.

    With ``every`` (e.g. ``"5 minutes"``) it keeps watching ``source_dir`` for
    new files until stopped; without it, it processes the files available now
    and stops. Progress lives in ``<stream_root>/_checkpoint``, so a restart
    resumes where the last run stopped. The zone catalogue is validated once,
    by the caller's ``load_zones``, before the stream starts.
    """
    processed_root = _processed_root(stream_root)
    stream = arriving_files(spark, source_dir, pattern, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _id: append_files(batch, source_dir, zones, processed_root))
              .option("checkpointLocation", f"{stream_root}/_checkpoint"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_clean_trips_stream(spark: SparkSession, source_dir: str, pattern: str, zones: DataFrame,
                           stream_root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Process every file available under ``source_dir`` and return the processed rows.

    A later call resumes with the files that arrived since.
    """
    start_clean_trips_stream(spark, source_dir, pattern, zones, stream_root,
                             max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_processed(spark, _processed_root(stream_root))


def processed_stream(spark: SparkSession, clean_stream_root: str) -> DataFrame:
    """The processed layer written by the cleaning stream, read as a file stream."""
    root = _processed_root(clean_stream_root)
    return (spark.readStream.schema(PROCESSED_TRIP_SCHEMA)
            .option("basePath", root).option("pathGlobFilter", "*.parquet")
            .option("maxFileAge", files.ANY_AGE).parquet(root))


def is_late(tolerance: str = LATE_TOLERANCE):
    """A trip is late when its pickup lies more than ``tolerance`` before its file's month."""
    return F.col("pickup_datetime") < period_start() - F.expr(f"INTERVAL {tolerance}")


def _overwrite(path: str):
    def write(batch: DataFrame, _id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_hourly_demand_stream(spark: SparkSession, clean_stream_root: str, out_root: str) -> DataFrame:
    """Hourly trips and revenue per platform over the processed stream; late rows set aside.

    Late rows go to ``<out_root>/late`` through an exactly-once file sink. The
    aggregate uses no watermark, so a row arriving in any order still counts;
    its state holds one entry per hour and platform.
    """
    trips = processed_stream(spark, clean_stream_root)
    late = trips.where(is_late())
    on_time = trips.where(~is_late())
    hourly = (on_time.groupBy(F.window("pickup_datetime", "1 hour").alias("w"), "platform")
              .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_fare").alias("revenue"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "platform", "trips", "revenue"))
    late_q = (late.writeStream.format("parquet").option("path", f"{out_root}/late")
              .option("checkpointLocation", f"{out_root}/_checkpoint_late")
              .trigger(availableNow=True).start())
    agg_q = (hourly.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out_root}/hourly"))
             .option("checkpointLocation", f"{out_root}/_checkpoint_hourly")
             .trigger(availableNow=True).start())
    late_q.awaitTermination()
    agg_q.awaitTermination()
    return read_hourly_demand(spark, out_root)


def read_hourly_demand(spark: SparkSession, out_root: str) -> DataFrame:
    schema = ("window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, platform STRING, "
              "trips BIGINT, revenue DOUBLE")
    if not files.any_match(spark, f"{out_root}/hourly/*.parquet"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_root}/hourly").orderBy("window_start", "platform")


def read_late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows the hourly stream set aside as late."""
    return spark.read.schema(PROCESSED_TRIP_SCHEMA).parquet(f"{out_root}/late")


def _replace_rankings(path: str):
    def write(counts: DataFrame, _id: int) -> None:
        (rank_within_period(counts, "pickup_zone", 10)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(path))
    return write


def run_top_zones_stream(spark: SparkSession, clean_stream_root: str, out_root: str) -> DataFrame:
    """Keep the monthly top-ten pickup zones current; each updated period's ranking is replaced."""
    counts = (processed_stream(spark, clean_stream_root)
              .groupBy("year", "month", "pickup_zone").agg(F.count(F.lit(1)).alias("trips")))
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(_replace_rankings(f"{out_root}/ranking"))
             .option("checkpointLocation", f"{out_root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = "pickup_zone STRING, trips BIGINT, rank INT, year INT, month INT"
    if not files.any_match(spark, f"{out_root}/ranking/year=*/month=*/*.parquet"):
        return spark.createDataFrame([], schema).select("year", "month", "pickup_zone", "trips", "rank")
    return (spark.read.schema(schema).parquet(f"{out_root}/ranking")
            .select("year", "month", "pickup_zone", "trips", "rank"))


# Reference SQL (DuckDB) of the hourly stream's final state, over trip_records and zone_lookup.
STREAM_HOURLY_DEMAND_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       platform, count(*) AS trips, sum(total_fare) AS revenue
FROM ({CLEAN_TRIPS_SQL})
WHERE pickup_datetime >= make_timestamp(year, month, 1, 0, 0, 0) - INTERVAL 24 HOUR
GROUP BY ALL
"""
