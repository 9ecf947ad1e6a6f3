"""Merges the small files that streams and repeated loads leave in the months of the processed layer."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.plans.periods import period_filter
from ridelake.sources.layers import MAX_RECORDS_PER_FILE, read_processed, replace_in_place


def month_files(spark: SparkSession, processed_root: str) -> DataFrame:
    """Every data file with its path, period, number of trips, and whether it lies in its month's own folder.

    Spark lists the files and reads only their footers. A file without trips counts too.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
              .load(processed_root).select(F.col("_metadata.file_path").alias("path")))
    year, month = [F.regexp_extract("path", r"/year=(\d+)/month=(\d+)/[^/]*$", part) for part in (1, 2)]
    trips = read_processed(spark, processed_root).groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("trips"))
    return (listed.join(trips, "path", "left")
            .select("path", year.cast("int").alias("year"), month.cast("int").alias("month"),
                    F.coalesce("trips", F.lit(0)).alias("trips"), (~month.startswith("0")).alias("in_place")))


def crowded_months(spark: SparkSession, processed_root: str, most: int = MAX_RECORDS_PER_FILE) -> list[tuple[int, int, int]]:
    """Year, month and needed number of files of each month that has more of them, or some in another folder."""
    months = (month_files(spark, processed_root).groupBy("year", "month")
              .agg(F.ceil(F.sum("trips") / most).alias("needed"), F.count(F.lit(1)).alias("files"), F.every("in_place").alias("in_place"))
              .where("needed > 0 AND (files > needed OR NOT in_place)").orderBy("year", "month"))
    return [(r["year"], r["month"], r["needed"]) for r in months.collect()]


def compact_months(spark: SparkSession, processed_root: str, most: int = MAX_RECORDS_PER_FILE) -> list[tuple[int, int]]:
    """Rewrite the crowded months with ``most`` trips in each file but the last; returns them.

    A trip's place follows from its file and its row there, so each new file is written by one task of known size,
    however large the month. Months with as few files as possible stay untouched.
    """
    months = crowded_months(spark, processed_root, most)
    if not months:
        return []
    periods = [(year, month) for year, month, _ in months]
    ends = list(accumulate(needed for *_, needed in months))
    first = [(year, month, end - needed) for (year, month, needed), end in zip(months, ends)]
    before = Window.partitionBy("year", "month").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = (month_files(spark, processed_root).where(period_filter(periods))
              .withColumn("_before", F.coalesce(F.sum("trips").over(before), F.lit(0)))
              .join(F.broadcast(spark.createDataFrame(first, "year INT, month INT, _first INT")), ["year", "month"])
              .select(F.col("path").alias("_path"), "_before", "_first"))
    trips = read_processed(spark, processed_root).where(period_filter(periods))
    target = F.col("_first") + F.floor((F.col("_before") + F.col("_row")) / most)
    placed = (trips.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
              .join(starts, "_path").repartitionById(ends[-1], target.cast("int")))
    replace_in_place(spark, placed.select(*trips.columns), processed_root, periods)
    return periods


def files_by_month(spark: SparkSession, processed_root: str) -> DataFrame:
    """Trips and data files of every month with trips."""
    return (month_files(spark, processed_root).groupBy("year", "month")
            .agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("files")).where("trips > 0").orderBy("year", "month"))
