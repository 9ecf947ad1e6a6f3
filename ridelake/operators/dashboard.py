"""Figures and series the dashboard shows, computed from the stored marts.

Marts are small (bounded by platforms x years, hours, boroughs, months x
zones), so these are cheap queries; defaults such as "the latest year" are
scalar subqueries resolved inside the plan rather than values pulled to the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.expressions import format_count, format_fixed, format_money, month_name
from ridelake.operators.marts import (
    BOROUGH_STATS_SQL,
    DEMAND_BY_HOUR_SQL,
    PLATFORM_BY_YEAR_SQL,
    TOP_ZONES_BY_MONTH_SQL,
)

DEFAULT_PLATFORMS = ("Uber", "Lyft")


def latest_year(platform_by_year: DataFrame) -> Column:
    """The latest year of the platform mart, as a scalar subquery."""
    return platform_by_year.select(F.max("year")).scalar()


def _year_or_latest(year, platform_by_year: DataFrame) -> Column:
    return F.lit(year) if year is not None else latest_year(platform_by_year)


def overview_kpis(platform_by_year: DataFrame) -> DataFrame:
    """Trips, revenue, unweighted mean of the platform-year mean fares, number of years.

    An empty mart gives no row.
    """
    return (platform_by_year.agg(
        F.sum("total_trips").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("avg_fare").alias("avg_fare"),
        F.count_distinct("year").alias("n_years"))
        .where(F.col("total_trips").isNotNull()))


def select_year_platforms(platform_by_year: DataFrame, year=None,
                          platforms=DEFAULT_PLATFORMS) -> DataFrame:
    """The platform mart sliced to one year (default the latest) and a platform set."""
    return platform_by_year.where((F.col("year") == _year_or_latest(year, platform_by_year))
                                  & F.col("platform").isin(list(platforms)))


def period_kpis(platform_by_year: DataFrame, year=None, platforms=DEFAULT_PLATFORMS) -> DataFrame:
    """Figures of one year and platform set; no row when nothing is selected."""
    return (select_year_platforms(platform_by_year, year, platforms).agg(
        F.sum("total_trips").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("avg_fare").alias("avg_fare"),
        F.sum("shared_trips").alias("shared_trips"))
        .where(F.col("total_trips").isNotNull()))


def weighted_fare_kpis(platform_by_year: DataFrame) -> DataFrame:
    """Trips and revenue with both the dashboard's unweighted and the per-trip mean fare."""
    return (platform_by_year.agg(
        F.coalesce(F.sum("total_trips"), F.lit(0)).alias("total_trips"),
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.avg("avg_fare").alias("avg_fare"))
        .withColumn("weighted_avg_fare",
                    F.try_divide(F.col("total_revenue"), F.col("total_trips").cast("double"))))


def borough_totals(borough_stats: DataFrame) -> DataFrame:
    """Trips per named borough over all years, smallest first."""
    return (borough_stats.where(F.col("pickup_borough").isNotNull())
            .groupBy("pickup_borough").agg(F.sum("trips").alias("trips"))
            .orderBy("trips", "pickup_borough"))


def borough_year_totals(borough_stats: DataFrame, platform_by_year: DataFrame, year=None) -> DataFrame:
    """Trips per named borough in one year (default the latest), smallest first."""
    return borough_totals(borough_stats.where(F.col("year") == _year_or_latest(year, platform_by_year)))


def platform_share(platform_by_year: DataFrame) -> DataFrame:
    """Each platform's trips over all years and its percent of all trips."""
    per = platform_by_year.groupBy("platform").agg(F.sum("total_trips").alias("total_trips"))
    total = platform_by_year.select(F.sum("total_trips")).scalar()
    return (per.withColumn("pct", F.try_divide(F.col("total_trips") * 100.0, total))
            .orderBy(F.desc("total_trips"), "platform"))


def available_periods(platform_by_year: DataFrame, top_zones_by_month: DataFrame) -> DataFrame:
    """Selectable (year, month) pairs with Spanish month names and the default selection.

    Years come from the platform mart; months of a year from the zone ranking,
    or 1 to 12 for every year when the ranking is empty.
    """
    years = platform_by_year.select("year").distinct()
    ranked = years.join(top_zones_by_month.select("year", "month").distinct(), "year")
    fallback = (years.where(~top_zones_by_month.exists())
                .select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    periods = ranked.unionByName(fallback)
    latest = periods.select(F.max("year")).scalar()
    first_month = periods.where(F.col("year") == latest).select(F.min("month")).scalar()
    return (periods.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        month_name("month").alias("month_name"),
        ((F.col("year") == latest) & (F.col("month") == first_month)).alias("is_default"))
        .orderBy("year", "month"))


def platform_series(platform_by_year: DataFrame, demand_by_hour: DataFrame,
                    platforms=None) -> DataFrame:
    """Per-platform chart series: trips and mean fare by year, trips by hour."""
    parts = [
        platform_by_year.select(F.lit("trips_by_year").alias("series"), "platform",
                                F.col("year").alias("x"), F.col("total_trips").cast("double").alias("y")),
        platform_by_year.select(F.lit("fare_by_year").alias("series"), "platform",
                                F.col("year").alias("x"), F.col("avg_fare").alias("y")),
        demand_by_hour.select(F.lit("trips_by_hour").alias("series"), "platform",
                              F.col("hour").alias("x"), F.col("trips").cast("double").alias("y")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    if platforms is not None:
        out = out.where(F.col("platform").isin(list(platforms)))
    return out.select("series", "platform", F.col("x").cast("int").alias("x"), "y").orderBy(
        "series", "x", "platform")


def _top_k(df: DataFrame, name_col: str, count_col: str, k: int, partition: list[str] | None = None) -> DataFrame:
    """Keep the k rows with most ``count_col`` per partition; ties go to the smaller name."""
    w = Window.orderBy(F.desc(count_col), F.asc(name_col))
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.desc(count_col), F.asc(name_col))
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def period_top_zones(top_zones_by_month: DataFrame, platform_by_year: DataFrame,
                     year=None, month=None, k: int = 10) -> DataFrame:
    """The k busiest named zones of one period as the period view lists them."""
    y = _year_or_latest(year, platform_by_year)
    m = F.lit(month) if month is not None else (
        top_zones_by_month.where(F.col("year") == y).select(F.min("month")).scalar())
    sums = (top_zones_by_month
            .where((F.col("year") == y) & (F.col("month") == m) & F.col("pickup_zone").isNotNull())
            .groupBy("pickup_zone").agg(F.sum("trips").alias("trips")))
    return _top_k(sums, "pickup_zone", "trips", k).orderBy("position")


def hourly_demand_for_platforms(demand_by_hour: DataFrame, platforms=DEFAULT_PLATFORMS) -> DataFrame:
    """The hourly mart for a platform set (it pools all periods, so no period filter)."""
    return demand_by_hour.where(F.col("platform").isin(list(platforms))).orderBy("hour", "platform")


# Display headers of the platform summary table, as the dashboard labels them.
PLATFORM_SUMMARY_LABELS = {
    "platform": "Plataforma", "year": "Ano", "total_trips": "Viajes", "total_revenue": "Revenue",
    "avg_fare": "Tarifa Prom.", "avg_miles": "Millas Prom.", "shared_trips": "Compartidos",
}


def platform_summary_table(platform_by_year: DataFrame, year=None, platforms=None,
                           labels: bool = True) -> DataFrame:
    """The platform mart formatted for display: ``1,234`` counts, ``$1,234`` revenue, ``$12.34`` fares."""
    df = platform_by_year
    if year is not None:
        df = df.where(F.col("year") == year)
    if platforms is not None:
        df = df.where(F.col("platform").isin(list(platforms)))
    out = df.orderBy("year", "platform").select(
        "platform", "year",
        format_count("total_trips").alias("total_trips"),
        format_money("total_revenue").alias("total_revenue"),
        format_money("avg_fare", 2).alias("avg_fare"),
        format_fixed("avg_miles", 2, " mi").alias("avg_miles"),
        format_count("shared_trips").alias("shared_trips"))
    return out.withColumnsRenamed(PLATFORM_SUMMARY_LABELS) if labels else out


# Reference SQL (DuckDB) over trip_records and zone_lookup, via the marts' SQL.
OVERVIEW_KPIS_SQL = f"""
SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
       avg(avg_fare) AS avg_fare, count(DISTINCT year) AS n_years
FROM ({PLATFORM_BY_YEAR_SQL}) HAVING count(*) > 0
"""

PERIOD_KPIS_SQL = f"""
WITH p AS ({PLATFORM_BY_YEAR_SQL})
SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
       avg(avg_fare) AS avg_fare, CAST(sum(shared_trips) AS BIGINT) AS shared_trips
FROM p WHERE year = (SELECT max(year) FROM p) AND platform IN ('Uber', 'Lyft')
HAVING count(*) > 0
"""

WEIGHTED_FARE_KPIS_SQL = f"""
WITH p AS ({PLATFORM_BY_YEAR_SQL})
SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips, coalesce(sum(total_revenue), 0) AS total_revenue,
       avg(avg_fare) AS avg_fare,
       CASE WHEN coalesce(sum(total_trips), 0) = 0 THEN NULL ELSE sum(total_revenue) / sum(total_trips) END AS weighted_avg_fare
FROM p
"""

BOROUGH_TOTALS_SQL = f"""
SELECT pickup_borough, CAST(sum(trips) AS BIGINT) AS trips FROM ({BOROUGH_STATS_SQL})
WHERE pickup_borough IS NOT NULL GROUP BY pickup_borough ORDER BY trips
"""

BOROUGH_YEAR_TOTALS_SQL = f"""
SELECT pickup_borough, CAST(sum(trips) AS BIGINT) AS trips FROM ({BOROUGH_STATS_SQL})
WHERE pickup_borough IS NOT NULL AND year = (SELECT max(year) FROM ({PLATFORM_BY_YEAR_SQL}))
GROUP BY pickup_borough ORDER BY trips
"""

PLATFORM_SHARE_SQL = f"""
WITH p AS ({PLATFORM_BY_YEAR_SQL})
SELECT platform, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       100.0 * sum(total_trips) / (SELECT sum(total_trips) FROM p) AS pct
FROM p GROUP BY platform
"""

AVAILABLE_PERIODS_SQL = f"""
WITH p AS ({PLATFORM_BY_YEAR_SQL}), t AS ({TOP_ZONES_BY_MONTH_SQL}),
periods AS (
  SELECT DISTINCT y.year, t.month FROM (SELECT DISTINCT year FROM p) y JOIN t ON t.year = y.year
  UNION ALL
  SELECT y.year, CAST(m.m AS INTEGER) AS month FROM (SELECT DISTINCT year FROM p) y, range(1, 13) m(m)
  WHERE NOT EXISTS (SELECT 1 FROM t))
SELECT year, month,
       (['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
         'Octubre', 'Noviembre', 'Diciembre'])[month] AS month_name,
       year = (SELECT max(year) FROM periods)
         AND month = (SELECT min(month) FROM periods WHERE year = (SELECT max(year) FROM periods)) AS is_default
FROM periods ORDER BY year, month
"""

PLATFORM_SERIES_SQL = f"""
WITH p AS ({PLATFORM_BY_YEAR_SQL}), d AS ({DEMAND_BY_HOUR_SQL})
SELECT 'trips_by_year' AS series, platform, year AS x, CAST(total_trips AS DOUBLE) AS y FROM p
UNION ALL SELECT 'fare_by_year', platform, year, avg_fare FROM p
UNION ALL SELECT 'trips_by_hour', platform, hour, CAST(trips AS DOUBLE) FROM d
"""

PERIOD_TOP_ZONES_SQL = f"""
WITH p AS ({PLATFORM_BY_YEAR_SQL}), t AS ({TOP_ZONES_BY_MONTH_SQL}),
sel AS (SELECT (SELECT max(year) FROM p) AS y),
selm AS (SELECT y, (SELECT min(month) FROM t, sel WHERE t.year = sel.y) AS m FROM sel),
sums AS (
  SELECT pickup_zone, CAST(sum(trips) AS BIGINT) AS trips FROM t, selm
  WHERE t.year = selm.y AND t.month = selm.m AND pickup_zone IS NOT NULL GROUP BY pickup_zone)
SELECT pickup_zone, trips, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (ORDER BY trips DESC, pickup_zone) AS position FROM sums)
WHERE position <= 10
"""

HOURLY_DEMAND_FOR_PLATFORMS_SQL = f"""
SELECT * FROM ({DEMAND_BY_HOUR_SQL}) WHERE platform IN ('Uber', 'Lyft') ORDER BY hour, platform
"""
