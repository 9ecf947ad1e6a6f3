"""The four reporting marts and the zone counts they rank.

Cleaned trips are summarised once, by a partial + final hash aggregation; each
mart aggregates that small summary again. The monthly ranking runs its window
over counts, so its input is bounded by periods x zones rather than by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.expressions import is_shared
from ridelake.operators.cleaning import CLEAN_TRIPS_SQL


def trip_summary(trips: DataFrame) -> DataFrame:
    """Counts and sums from which every mart follows; its size is bounded by months, hours and zones.

    A summary is returned as it is, so the marts take trips or a summary made before.
    """
    if "shared_trips" in trips.columns:
        return trips
    return trips.groupBy("year", "month", "platform", "hour", "pickup_zone", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_fare").alias("revenue"), F.count("total_fare").alias("fares"),
        F.sum("trip_miles").alias("miles"), F.count("trip_miles").alias("distances"),
        F.count_if(is_shared("shared_request_flag")).alias("shared_trips"))


def _mean(total: str, n: str):
    return F.sum(total) / F.when(F.sum(n) > 0, F.sum(n))


def platform_by_year(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare, mean distance and shared rides per platform and year."""
    return (trip_summary(trips).groupBy("platform", "year").agg(
        F.sum("trips").alias("total_trips"),
        F.sum("revenue").alias("total_revenue"),
        _mean("revenue", "fares").alias("avg_fare"),
        _mean("miles", "distances").alias("avg_miles"),
        F.sum("shared_trips").alias("shared_trips"))
        .orderBy("year", "platform"))


def demand_by_hour(trips: DataFrame) -> DataFrame:
    """Trips and mean total fare per platform and pickup hour, all periods pooled."""
    return (trip_summary(trips).groupBy("platform", "hour").agg(
        F.sum("trips").alias("trips"), _mean("revenue", "fares").alias("avg_fare"))
        .orderBy("platform", "hour"))


def borough_stats(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough (NULL is a group) and year, busiest first."""
    return (trip_summary(trips).groupBy("pickup_borough", "year").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
        .orderBy(F.desc("trips"), F.asc_nulls_first("pickup_borough"), "year"))


def zone_month_counts(trips: DataFrame, zone_col: str = "pickup_zone") -> DataFrame:
    """Trips per period and zone name; ids sharing a name merge, NULL is one group."""
    return trips.groupBy("year", "month", zone_col).agg(F.count(F.lit(1)).alias("trips"))


def rank_within_period(counts: DataFrame, zone_col: str, n: int = 10) -> DataFrame:
    """Rank zones by trips within each period, ties sharing a rank; keep rank <= n.

    Spark plans the ``rank <= n`` filter as a WindowGroupLimit below the
    window, so each task keeps only the top candidates of its periods.
    """
    w = Window.partitionBy("year", "month").orderBy(F.desc("trips"))
    return (counts.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= n)
            .select("year", "month", zone_col, "trips", "rank"))


def top_zones_by_month(trips: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest pickup zones of each period, keeping every zone tied within the cut."""
    counts = trip_summary(trips).groupBy("year", "month", "pickup_zone").agg(F.sum("trips").alias("trips"))
    return rank_within_period(counts, "pickup_zone", n)


# Row order of each stored mart as (column, ascending) pairs; the monthly ranking has none.
MART_ORDER = {
    "platform_by_year": [("year", True), ("platform", True)],
    "demand_by_hour": [("platform", True), ("hour", True)],
    "borough_stats": [("trips", False), ("pickup_borough", True), ("year", True)],
    "top_zones_by_month": [],
}

MART_BUILDERS = {
    "platform_by_year": platform_by_year,
    "demand_by_hour": demand_by_hour,
    "borough_stats": borough_stats,
    "top_zones_by_month": top_zones_by_month,
}


# Reference SQL (DuckDB) over trip_records and zone_lookup.
PLATFORM_BY_YEAR_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT platform, year, count(*) AS total_trips, sum(total_fare) AS total_revenue,
       avg(total_fare) AS avg_fare, avg(trip_miles) AS avg_miles,
       count(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_trips
FROM clean_trips GROUP BY platform, year ORDER BY year, platform
"""

DEMAND_BY_HOUR_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT platform, hour, count(*) AS trips, avg(total_fare) AS avg_fare
FROM clean_trips GROUP BY platform, hour ORDER BY platform, hour
"""

BOROUGH_STATS_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT pickup_borough, year, count(*) AS trips, sum(total_fare) AS revenue
FROM clean_trips GROUP BY pickup_borough, year ORDER BY trips DESC
"""

ZONE_MONTH_COUNTS_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT year, month, pickup_zone, count(*) AS trips
FROM clean_trips GROUP BY year, month, pickup_zone
"""

TOP_ZONES_BY_MONTH_SQL = f"""
WITH counts AS ({ZONE_MONTH_COUNTS_SQL})
SELECT year, month, pickup_zone, trips, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year, month ORDER BY trips DESC) AS rnk FROM counts)
WHERE rnk <= 10
"""
