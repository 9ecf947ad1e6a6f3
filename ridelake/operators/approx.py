"""Approximate statistics: quantiles, distinct routes and heavy pickup zones.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``); both combine
partial states map-side, so a hot group is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.cleaning import CLEAN_TRIPS_SQL

# Rank error of the quantile summaries: 1 / ACCURACY of the group size.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of total fare per platform and year."""
    q = F.percentile_approx("total_fare", [0.5, 0.9, 0.99], ACCURACY)
    return (trips.groupBy("platform", "year").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("platform", "year", "trips", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
            .orderBy("year", "platform"))


def approx_median_miles_by_zone(trips: DataFrame) -> DataFrame:
    """Approximate median distance per pickup zone name (NULL is one group)."""
    return (trips.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_miles", 0.5, ACCURACY).alias("median_miles"))
        .orderBy("pickup_zone"))


def approx_distinct_routes(trips: DataFrame) -> DataFrame:
    """Trips and the approximate number of distinct (pickup, drop-off) id pairs per period."""
    route = F.struct("PULocationID", "DOLocationID")
    return (trips.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(route, DISTINCT_RSD).cast("double").alias("routes"))
        .orderBy("year", "month"))


def approx_heavy_pickup_zones(trips: DataFrame, threshold: float = 0.045) -> DataFrame:
    """Pickup ids holding at least ``threshold`` of their period's trips.

    Counts per (period, id) are aggregated map-side; the zone id space is
    small, so the counts are exact (well inside the allowed error) and cost
    no more than a sketch. The period total is a second aggregate of those
    counts, joined back on the period key.
    """
    per = trips.groupBy("year", "month", "PULocationID").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("year", "month").agg(F.sum("n").alias("_total"))
    return (per.join(totals, ["year", "month"])
            .where(F.col("n") >= F.col("_total") * threshold)
            .select("year", "month", "PULocationID", F.col("n").cast("double").alias("est_trips"),
                    (F.col("n") / F.col("_total")).alias("share"))
            .orderBy("year", "month", F.desc("est_trips")))


# Exact counterparts in DuckDB, as a reference for the approximations.
_CT = f"WITH clean_trips AS ({CLEAN_TRIPS_SQL})"

EXACT_DISTINCT_ROUTES_SQL = f"""{_CT}
SELECT year, month, count(*) AS trips, CAST(count(DISTINCT (PULocationID, DOLocationID)) AS DOUBLE) AS routes
FROM clean_trips GROUP BY ALL
"""

EXACT_HEAVY_PICKUP_ZONES_SQL = f"""{_CT},
per AS (SELECT year, month, PULocationID, count(*) AS n FROM clean_trips GROUP BY ALL),
tot AS (SELECT year, month, sum(n) AS total FROM per GROUP BY ALL)
SELECT p.year, p.month, p.PULocationID, CAST(p.n AS DOUBLE) AS est_trips, p.n / t.total AS share
FROM per p JOIN tot t USING (year, month) WHERE p.n >= 0.045 * t.total
"""
