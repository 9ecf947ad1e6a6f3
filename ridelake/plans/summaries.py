"""The marts, built from counts and sums that are stored by month.

When months of the processed layer change, only their trips are read again: their summaries are replaced, and all
marts follow from the summaries, which are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.marts import MART_BUILDERS, MART_ORDER, trip_summary
from ridelake.plans.periods import period_filter
from ridelake.sources.layers import Lake, marker_times, read_processed, write_mart, write_periods


def months_behind(spark: SparkSession, lake: Lake) -> list[tuple[int, int]]:
    """Processed months whose summary is missing or not newer than their trips."""
    summed = marker_times(spark, lake.summary)
    return sorted(p for p, stamp in marker_times(spark, lake.processed).items() if summed.get(p, -1) <= stamp)


def month_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    """The summary of every processed month; only the trips of months that changed are read."""
    behind = months_behind(spark, lake)
    if behind:
        trips = read_processed(spark, lake.processed).where(period_filter(behind))
        write_periods(spark, trip_summary(trips).repartition("year", "month"), lake.summary, behind)
    schema = trip_summary(read_processed(spark, lake.processed)).schema
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(lake.summary)


def refresh_marts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild and replace the four marts over all processed months: mart and its number of rows.

    Any failure raises; nothing reports success for a mart that was not written.
    """
    summary = month_summaries(spark, lake)
    rows = [(name, spark.read.parquet(write_mart(build(summary), lake.output, name, MART_ORDER[name])).count())
            for name, build in MART_BUILDERS.items()]
    return spark.createDataFrame(rows, "mart STRING, rows BIGINT")
