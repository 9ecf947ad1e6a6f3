"""Exploration views over one month of raw, uncleaned trips.

Repeated and dirty rows count here on purpose: these views describe the file
as it arrived. Totals for percentages are scalar subqueries, not driver values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.expressions import platform_name
from ridelake.sources.readers import zone_role
from ridelake.sources.schemas import TRIP_KEY_COLUMNS

BIN_WIDTH = 2.5
#: Rows that one task may merge for a sample.
MERGED_ROWS = 5_000_000


def _narrow(keyed: DataFrame, n: int) -> DataFrame:
    """Only rows below the smallest power-of-two share of all hashes that still leaves n rows.

    One aggregate counts all shares at once, so repeated rows, which have equal hashes, can't make it too small.
    """
    bounds = [2 ** (64 - i) - 2 ** 63 for i in range(1, 48)]
    counts = keyed.agg(*[F.count_if(F.col("_draw") < F.lit(b)) for b in bounds]).first()
    enough = [b for b, count in zip(bounds, counts, strict=True) if count >= n]
    return keyed.where(F.col("_draw") < F.lit(enough[-1])) if enough else keyed


def sample_trips(raw_month: DataFrame, n: int = 50_000, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows drawn without replacement, reproducibly for a seed.

    Each row gets a seeded 64-bit hash of its content and the n smallest are
    kept. Identical rows share a hash and are interchangeable, so the drawn
    multiset depends on neither file layout nor task order.

    Each task keeps its n smallest rows and one merges them, in a single scan.
    A month of so many tasks that more than ``MERGED_ROWS`` could meet there is
    first narrowed to the smallest hashes, which gives the same rows.
    """
    keyed = raw_month.select(*TRIP_KEY_COLUMNS, F.xxhash64(F.lit(seed), *TRIP_KEY_COLUMNS).alias("_draw"))
    if n * raw_month.rdd.getNumPartitions() > MERGED_ROWS:
        keyed = _narrow(keyed, n)
    return keyed.orderBy("_draw", *TRIP_KEY_COLUMNS).limit(n).select(*TRIP_KEY_COLUMNS)


def raw_platform_mix(raw_month: DataFrame) -> DataFrame:
    """Rows and percent per platform; unmapped and NULL licence codes form one NULL group."""
    total = raw_month.select(F.count(F.lit(1))).scalar()
    return (raw_month.groupBy(platform_name("hvfhs_license_num", default=None).alias("platform"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("pct", F.col("trips") * 100.0 / total)
            .orderBy(F.desc("trips")))


def cap_fares(raw_month: DataFrame, cap: float = 100.0) -> DataFrame:
    """Rows with a base fare below ``cap`` (no lower bound; NULL and NaN excluded)."""
    fare = F.col("base_passenger_fare")
    return raw_month.where((fare < cap) & ~F.isnan(fare))


def fare_histogram(raw_month: DataFrame, cap: float = 100.0, bins: int = 40) -> DataFrame:
    """Histogram of fares below ``cap`` in equal bins; bin 0 holds negative fares."""
    width = cap / bins
    fare = F.col("base_passenger_fare")
    b = F.when(fare < 0, F.lit(0)).otherwise(F.floor(fare / width).cast("int") + 1)
    return (cap_fares(raw_month, cap).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("bin").cast("int").alias("bin"),
                    F.when(F.col("bin") > 0, (F.col("bin") - 1) * width).cast("double").alias("lo"),
                    (F.col("bin") * width).cast("double").alias("hi"),
                    "trips")
            .orderBy("bin"))


def hour_histogram(raw_month: DataFrame) -> DataFrame:
    """Rows per stored pickup hour; rows without a pickup time are not counted."""
    return (raw_month.where(F.col("pickup_datetime").isNotNull())
            .groupBy(F.hour("pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("hour"))


def raw_top_zones(raw_month: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent named pickup zones, ties broken by name."""
    counts = (raw_month.join(zone_role(zones, "pickup"), "PULocationID", "left")
              .where(F.col("pickup_zone").isNotNull())
              .groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips")))
    w = Window.orderBy(F.desc("trips"), F.asc("pickup_zone"))
    return (counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .orderBy("position"))


# Reference SQL (DuckDB) for the default month 2023-01 over trip_records and zone_lookup.
_MONTH = "(SELECT * FROM trip_records WHERE year = 2023 AND month = 1)"

RAW_PLATFORM_MIX_SQL = f"""
SELECT CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber' WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft' END AS platform,
       count(*) AS trips, 100.0 * count(*) / (SELECT count(*) FROM {_MONTH}) AS pct
FROM {_MONTH} GROUP BY 1
"""

FARE_HISTOGRAM_SQL = f"""
SELECT CAST(bin AS INTEGER) AS bin, CAST(CASE WHEN bin > 0 THEN (bin - 1) * 2.5 END AS DOUBLE) AS lo,
       CAST(bin * 2.5 AS DOUBLE) AS hi, count(*) AS trips
FROM (SELECT CASE WHEN base_passenger_fare < 0 THEN 0 ELSE CAST(floor(base_passenger_fare / 2.5) AS INTEGER) + 1 END AS bin
      FROM {_MONTH} WHERE base_passenger_fare < 100 AND NOT isnan(base_passenger_fare))
GROUP BY bin
"""

HOUR_HISTOGRAM_SQL = f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM {_MONTH} WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

RAW_TOP_ZONES_SQL = f"""
WITH zones AS (
  SELECT DISTINCT CAST(LocationID AS BIGINT) AS LocationID,
         CASE WHEN Zone IN ('', 'N/A', 'NA') THEN NULL ELSE Zone END AS Zone FROM zone_lookup),
c AS (SELECT z.Zone AS pickup_zone, count(*) AS trips FROM {_MONTH} t JOIN zones z ON t.PULocationID = z.LocationID
      WHERE z.Zone IS NOT NULL GROUP BY 1)
SELECT pickup_zone, trips, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (ORDER BY trips DESC, pickup_zone) AS position FROM c) WHERE position <= 15
"""
