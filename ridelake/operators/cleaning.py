"""Cleaning, de-duplication and zone enrichment of raw trips.

``clean_trips`` is the heart of the lake: it filters, de-duplicates and
enriches raw trips. The only shuffle is the de-duplication; the zone lookup is
a broadcast hash join against the validated (size-checked) catalogue.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.expressions import (
    null_if_nan,
    platform_name,
    positive,
    total_fare,
)
from ridelake.sources.readers import zone_role
from ridelake.sources.schemas import PROCESSED_TRIP_COLUMNS, TRIP_KEY_COLUMNS

# Column that spreads each period over several write tasks; it is a function
# of the trip key, so adding it to the de-duplication key changes nothing.
BUCKET_COLUMN = "_bucket"
# Trips that one task takes, about; bounds its memory whatever the session's number of shuffle partitions.
TASK_TRIPS = 500_000


def tasks_for(trips: DataFrame) -> int:
    """Tasks for a shuffle of the trips: the session's number, or more if the table is large."""
    return max(int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(trips.count() / TASK_TRIPS))


def has_keys() -> Column:
    return (F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull()
            & F.col("DOLocationID").isNotNull())


def keep_valid(raw: DataFrame) -> DataFrame:
    """Rows with pickup time and both zone ids, and a fare and distance above 0.

    The plain ``> 0`` comparisons are pushed to the Parquet scan; the NaN
    checks run right after it.
    """
    return (raw.where(has_keys() & positive("base_passenger_fare") & positive("trip_miles"))
            .withColumn("tips", null_if_nan("tips")))


def trip_bucket(buckets_by_period: dict[tuple[int, int], int]) -> Column:
    """Number of the bucket that a trip falls into, from 0; each period has buckets of its own.

    Big periods get more buckets, so a period holding a third of all rows is
    still split over many tasks, while small periods land in one file. Trips
    of a period without a count are spread over all buckets.
    """
    first, pairs = 0, []
    for (y, m), n in sorted(buckets_by_period.items()):
        n = max(int(n), 1)
        pairs += [F.lit(y * 100 + m), F.struct(F.lit(first).alias("first"), F.lit(n).alias("n"))]
        first += n
    code = F.xxhash64(*[F.col(c) for c in TRIP_KEY_COLUMNS])
    if not pairs:
        return F.lit(0)
    own = F.try_element_at(F.create_map(*pairs), F.col("year") * 100 + F.col("month"))
    place = F.coalesce(own["first"], F.lit(0)) + F.pmod(code, F.coalesce(own["n"], F.lit(first)).cast("long"))
    return place.cast("int")


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add platform, time parts, total fare and the pickup zone (broadcast left join)."""
    derived = trips.select(
        *TRIP_KEY_COLUMNS,
        platform_name("hvfhs_license_num").alias("platform"),
        F.hour("pickup_datetime").alias("hour"),
        F.weekday("pickup_datetime").alias("day_of_week"),
        total_fare("base_passenger_fare", "tips").alias("total_fare"),
        *([BUCKET_COLUMN] if BUCKET_COLUMN in trips.columns else []))
    joined = derived.join(zone_role(zones, "pickup"), "PULocationID", "left")
    extra = [BUCKET_COLUMN] if BUCKET_COLUMN in trips.columns else []
    return joined.select(*PROCESSED_TRIP_COLUMNS, *extra)


def clean_trips(raw: DataFrame, zones: DataFrame,
                buckets_by_period: dict[tuple[int, int], int] | None = None) -> DataFrame:
    """Cleaned, de-duplicated and enriched trips.

    ``raw`` holds the eight read columns plus year and month, typed (see
    ``scan_trips``); ``zones`` comes from ``load_zones``. Rows equal in those
    ten columns (NULL equal to NULL, NaN tips as NULL) are kept once. The
    file's year and month are kept even when the pickup lies outside them.

    With ``buckets_by_period`` each bucket of trips goes to a task of its own
    before de-duplication: the de-duplication then needs no further shuffle,
    and each task holds one bucket of one period, which bounds its memory and
    keeps file counts low.
    """
    kept = keep_valid(raw)
    if buckets_by_period is None:
        unique = kept.dropDuplicates(TRIP_KEY_COLUMNS)
    else:
        total = sum(max(int(n), 1) for n in buckets_by_period.values()) or 1
        unique = (kept.withColumn(BUCKET_COLUMN, trip_bucket(buckets_by_period))
                  .repartitionById(total, F.col(BUCKET_COLUMN))
                  .dropDuplicates(TRIP_KEY_COLUMNS + [BUCKET_COLUMN]))
    return enrich(unique, zones)


def add_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned trips plus the drop-off zone and borough (broadcast left join)."""
    return trips.join(zone_role(zones, "dropoff"), "DOLocationID", "left").select(
        *PROCESSED_TRIP_COLUMNS, "dropoff_zone", "dropoff_borough")


def clean_quality_report(raw: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Per period, how many raw rows each cleaning rule removed, in rule order.

    raw_rows = missing_key + bad_fare + bad_miles + duplicates + kept.
    ``kept`` may give the cleaned row count per period (year, month, kept),
    e.g. counted from the processed layer, which saves a second
    de-duplication shuffle of the raw trips; without it the count is derived.
    """
    keyed = has_keys()
    fare_ok = positive("base_passenger_fare")
    miles_ok = positive("trip_miles")
    counts = raw.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~keyed).alias("missing_key"),
        F.count_if(keyed & ~F.coalesce(fare_ok, F.lit(False))).alias("bad_fare"),
        F.count_if(keyed & F.coalesce(fare_ok, F.lit(False))
                   & ~F.coalesce(miles_ok, F.lit(False))).alias("bad_miles"),
        F.count_if(keyed & F.coalesce(fare_ok & miles_ok, F.lit(False))).alias("valid"))
    distinct = kept if kept is not None else (
        keep_valid(raw).dropDuplicates(TRIP_KEY_COLUMNS)
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("kept")))
    return (counts.join(distinct, ["year", "month"], "left")
            .select("year", "month", "raw_rows", "missing_key", "bad_fare", "bad_miles",
                    (F.col("valid") - F.coalesce(F.col("kept"), F.lit(0))).alias("duplicates"),
                    F.coalesce(F.col("kept"), F.lit(0)).alias("kept")))


# Reference SQL (DuckDB) for the cleaning rules, over tables trip_records and zone_lookup.
ZONES_SQL = """
SELECT DISTINCT CAST(LocationID AS BIGINT) AS LocationID,
       CASE WHEN Borough IN ('', 'N/A', 'NA') THEN NULL ELSE Borough END AS Borough,
       CASE WHEN Zone IN ('', 'N/A', 'NA') THEN NULL ELSE Zone END AS Zone
FROM zone_lookup
"""

CLEAN_TRIPS_SQL = f"""
WITH zones AS ({ZONES_SQL}),
kept AS (
  SELECT DISTINCT hvfhs_license_num, CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         trip_miles, base_passenger_fare,
         CASE WHEN isnan(tips) THEN NULL ELSE tips END AS tips,
         shared_request_flag, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month
  FROM trip_records
  WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND base_passenger_fare > 0 AND NOT isnan(base_passenger_fare)
    AND trip_miles > 0 AND NOT isnan(trip_miles))
SELECT k.*,
       CASE WHEN hvfhs_license_num = 'HV0003' THEN 'Uber'
            WHEN hvfhs_license_num = 'HV0005' THEN 'Lyft' ELSE 'Other' END AS platform,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS day_of_week,
       base_passenger_fare + coalesce(tips, 0) AS total_fare,
       z.Zone AS pickup_zone, z.Borough AS pickup_borough
FROM kept k LEFT JOIN zones z ON k.PULocationID = z.LocationID
"""

TRIPS_WITH_DROPOFF_ZONE_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}), zones AS ({ZONES_SQL})
SELECT c.*, z.Zone AS dropoff_zone, z.Borough AS dropoff_borough
FROM clean_trips c LEFT JOIN zones z ON c.DOLocationID = z.LocationID
"""

CLEAN_QUALITY_REPORT_SQL = """
WITH staged AS (
  SELECT *,
    CASE WHEN pickup_datetime IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL THEN 'missing_key'
         WHEN NOT coalesce(base_passenger_fare > 0 AND NOT isnan(base_passenger_fare), false) THEN 'bad_fare'
         WHEN NOT coalesce(trip_miles > 0 AND NOT isnan(trip_miles), false) THEN 'bad_miles'
         ELSE 'valid' END AS stage
  FROM trip_records),
counts AS (
  SELECT year, month, count(*) AS raw_rows,
         count(*) FILTER (WHERE stage = 'missing_key') AS missing_key,
         count(*) FILTER (WHERE stage = 'bad_fare') AS bad_fare,
         count(*) FILTER (WHERE stage = 'bad_miles') AS bad_miles,
         count(*) FILTER (WHERE stage = 'valid') AS valid
  FROM staged GROUP BY year, month),
kept AS (
  SELECT year, month, count(*) AS kept FROM (
    SELECT DISTINCT hvfhs_license_num, pickup_datetime, PULocationID, DOLocationID, trip_miles,
           base_passenger_fare, CASE WHEN isnan(tips) THEN NULL ELSE tips END AS tips,
           shared_request_flag, year, month
    FROM staged WHERE stage = 'valid') GROUP BY year, month)
SELECT c.year, c.month, c.raw_rows, c.missing_key, c.bad_fare, c.bad_miles,
       c.valid - coalesce(k.kept, 0) AS duplicates, coalesce(k.kept, 0) AS kept
FROM counts c LEFT JOIN kept k ON c.year = k.year AND c.month = k.month
"""
