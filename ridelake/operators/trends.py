"""Analytics over cleaned trips: trends, shares, calendars, flows and rankings.

Every query first aggregates trips with a partial + final hash aggregate, so
any window or self-join afterwards runs over aggregated rows (periods,
platforms, hours, zones), whose count does not grow with the trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.expressions import (
    is_shared,
    next_period_start,
    period_index,
    period_start,
    platform_name,
    positive,
)
from ridelake.operators.cleaning import CLEAN_TRIPS_SQL, TRIPS_WITH_DROPOFF_ZONE_SQL, ZONES_SQL, keep_valid
from ridelake.operators.marts import PLATFORM_BY_YEAR_SQL, TOP_ZONES_BY_MONTH_SQL, rank_within_period
from ridelake.sources.readers import zone_role
from ridelake.sources.schemas import TRIP_KEY_COLUMNS


def _one():
    return F.lit(1)



def demand_by_hour_year(trips: DataFrame) -> DataFrame:
    """Trips and mean total fare per platform, file year and pickup hour."""
    return (trips.groupBy("platform", "year", "hour")
            .agg(F.count(_one()).alias("trips"), F.avg("total_fare").alias("avg_fare"))
            .orderBy("platform", "year", "hour"))


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Trips and mean total fare per weekday (Monday 0) and pickup hour."""
    return (trips.groupBy("day_of_week", "hour")
            .agg(F.count(_one()).alias("trips"), F.avg("total_fare").alias("avg_fare"))
            .orderBy("day_of_week", "hour"))


def shared_rate_by_month(trips: DataFrame) -> DataFrame:
    """Trips, shared-ride requests (flag exactly 'Y') and their percent per period."""
    return (trips.groupBy("year", "month")
            .agg(F.count(_one()).alias("trips"),
                 F.count_if(is_shared("shared_request_flag")).alias("shared_trips"))
            .withColumn("shared_pct", F.col("shared_trips") * 100.0 / F.col("trips"))
            .orderBy("year", "month"))


def zone_month_revenue(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per period and pickup zone name."""
    return (trips.groupBy("year", "month", "pickup_zone")
            .agg(F.count(_one()).alias("trips"), F.sum("total_fare").alias("revenue"))
            .withColumn("avg_fare", F.col("revenue") / F.col("trips")))


def tip_rate_by_platform_year(trips: DataFrame) -> DataFrame:
    """Share of trips with a tip above 0 and the mean tip among them."""
    tipped = F.coalesce(F.col("tips") > 0, F.lit(False))
    return (trips.groupBy("platform", "year")
            .agg(F.count(_one()).alias("trips"), F.count_if(tipped).alias("tipped_trips"),
                 F.avg(F.when(tipped, F.col("tips"))).alias("avg_tip"))
            .select("platform", "year", "trips", "tipped_trips",
                    (F.col("tipped_trips") / F.col("trips")).alias("tip_rate"), "avg_tip")
            .orderBy("year", "platform"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and revenue per calendar date of pickup and platform, across file periods."""
    return (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "platform")
            .agg(F.count(_one()).alias("trips"), F.sum("total_fare").alias("revenue"))
            .orderBy("pickup_date", "platform"))


def rolling_7day_trips(daily: DataFrame) -> DataFrame:
    """Daily trips per platform with the mean over the seven calendar days ending that day.

    The window ranges over calendar days, so days without trips count as 0.
    """
    day = F.unix_date(F.col("pickup_date"))
    w = Window.partitionBy("platform").orderBy(day).rangeBetween(-6, 0)
    return (daily.select("platform", "pickup_date", "trips",
                         (F.sum("trips").over(w) / 7.0).alias("avg_7d"))
            .orderBy("platform", "pickup_date"))


def _previous(value: str, order: str, step: int, *partition: str):
    """The value of the row ``step`` before in ``order`` within the partition, or NULL on a gap.

    Runs over aggregated rows, so one scan feeds both the current and the
    previous period instead of a self-join that would scan the input twice.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return F.when(F.lag(order).over(w) == F.col(order) - step, F.lag(value).over(w))


def monthly_platform_trend(trips: DataFrame) -> DataFrame:
    """Monthly trips and revenue per platform with change against the calendar month before."""
    monthly = (trips.groupBy("platform", "year", "month")
               .agg(F.count(_one()).alias("trips"), F.sum("total_fare").alias("revenue"))
               .withColumn("_idx", period_index()))
    return (monthly.withColumn("prev_trips", _previous("trips", "_idx", 1, "platform"))
            .select("platform", "year", "month", "trips", "revenue", "prev_trips",
                    F.try_divide((F.col("trips") - F.col("prev_trips")) * 100.0,
                                 F.col("prev_trips")).alias("growth_pct"))
            .orderBy("platform", "year", "month"))


def platform_share_by_month(trips: DataFrame) -> DataFrame:
    """Each platform's share of its period's trips and revenue."""
    per = trips.groupBy("year", "month", "platform").agg(
        F.count(_one()).alias("trips"), F.sum("total_fare").alias("revenue"))
    w = Window.partitionBy("year", "month")
    return (per.select("year", "month", "platform", "trips", "revenue",
                       F.try_divide(F.col("trips") * 100.0, F.sum("trips").over(w)).alias("trip_share_pct"),
                       F.try_divide(F.col("revenue") * 100.0, F.sum("revenue").over(w)).alias("revenue_share_pct"))
            .orderBy("year", "month", "platform"))


def platform_year_over_year(platform_by_year: DataFrame) -> DataFrame:
    """Yearly trips and revenue per platform with growth against the year before."""
    cur = platform_by_year.select("platform", "year", "total_trips", "total_revenue")
    return (cur.withColumn("prev_trips", _previous("total_trips", "year", 1, "platform"))
            .withColumn("prev_revenue", _previous("total_revenue", "year", 1, "platform"))
            .select("platform", "year", "total_trips", "total_revenue", "prev_trips", "prev_revenue",
                    F.try_divide((F.col("total_trips") - F.col("prev_trips")) * 100.0,
                                 F.col("prev_trips")).alias("trips_growth_pct"),
                    F.try_divide((F.col("total_revenue") - F.col("prev_revenue")) * 100.0,
                                 F.col("prev_revenue")).alias("revenue_growth_pct"))
            .orderBy("platform", "year"))


def late_pickups_by_period(trips: DataFrame) -> DataFrame:
    """Per file period, trips whose pickup falls before or after that month."""
    ts = F.col("pickup_datetime")
    return (trips.groupBy("year", "month")
            .agg(F.count(_one()).alias("trips"),
                 F.count_if(ts < period_start()).alias("before_period"),
                 F.count_if(ts >= next_period_start()).alias("after_period"),
                 F.min(ts).alias("earliest_pickup"), F.max(ts).alias("latest_pickup"))
            .orderBy("year", "month"))


def unknown_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips without a pickup zone name per id, and whether the catalogue lists the id."""
    ids = zones.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("_listed"))
    return (trips.where(F.col("pickup_zone").isNull())
            .groupBy("PULocationID").agg(F.count(_one()).alias("trips"))
            .join(ids, "PULocationID", "left")
            .select("PULocationID", "trips", F.coalesce(F.col("_listed"), F.lit(False)).alias("in_catalogue"))
            .orderBy("PULocationID"))


def _by_dropoff(trips: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    """Trips and revenue per keys and drop-off zone; names are joined to the counts, not to the trips."""
    counts = trips.groupBy(*keys, "DOLocationID").agg(F.count(_one()).alias("trips"), F.sum("total_fare").alias("revenue"))
    return counts.join(zone_role(zones, "dropoff"), "DOLocationID", "left")


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per year between pickup and drop-off boroughs."""
    return (_by_dropoff(trips, zones, "year", "pickup_borough")
            .groupBy("year", "pickup_borough", "dropoff_borough")
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
            .orderBy("year", "pickup_borough", "dropoff_borough"))


def borough_hourly_profile(trips: DataFrame) -> DataFrame:
    """Hour-of-day profile of each pickup borough, as a percent of the borough's trips."""
    per = trips.groupBy("pickup_borough", "hour").agg(F.count(_one()).alias("trips"))
    w = Window.partitionBy("pickup_borough")
    return (per.withColumn("share_pct", F.col("trips") * 100.0 / F.sum("trips").over(w))
            .orderBy("pickup_borough", "hour"))


def top_routes_by_year(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest named pickup-to-drop-off zone pairs of each year."""
    pairs = (_by_dropoff(trips.where(F.col("pickup_zone").isNotNull()), zones, "year", "pickup_zone")
             .where(F.col("dropoff_zone").isNotNull())
             .groupBy("year", "pickup_zone", "dropoff_zone").agg(F.sum("trips").alias("trips")))
    w = Window.partitionBy("year").orderBy(F.desc("trips"), "pickup_zone", "dropoff_zone")
    return (pairs.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .orderBy("year", "position"))


def dropoff_top_zones_by_month(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest drop-off zone names of each period, ties kept."""
    counts = (_by_dropoff(trips, zones, "year", "month")
              .groupBy("year", "month", "dropoff_zone").agg(F.sum("trips").alias("trips")))
    return rank_within_period(counts, "dropoff_zone", n)


def zone_rank_changes(top_zones_by_month: DataFrame) -> DataFrame:
    """Each ranked zone's rank against its rank in the calendar month before (NULL zone matches NULL)."""
    cur = top_zones_by_month.withColumn("_idx", period_index())
    return (cur.withColumn("prev_rank", _previous("rank", "_idx", 1, "pickup_zone"))
            .select("year", "month", "pickup_zone", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("rank_change"))
            .orderBy("year", "month", "rank"))


# Lower edges of the distance bands in miles; the last band is open-ended.
DISTANCE_BAND_EDGES = [0.0, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0]


def trip_distance_bands(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per platform, year and trip-distance band."""
    miles = F.col("trip_miles")
    lo = None
    for edge in reversed(DISTANCE_BAND_EDGES):
        lo = F.when(miles >= edge, F.lit(edge)) if lo is None else lo.when(miles >= edge, F.lit(edge))
    hi_by_lo = F.create_map(*[F.lit(x) for pair in zip(DISTANCE_BAND_EDGES[:-1], DISTANCE_BAND_EDGES[1:])
                              for x in pair])
    banded = trips.withColumn("band_lo", lo)
    return (banded.groupBy("platform", "year", "band_lo")
            .agg(F.count(_one()).alias("trips"), F.sum("total_fare").alias("revenue"),
                 F.avg("total_fare").alias("avg_fare"), F.avg("trip_miles").alias("avg_miles"))
            .select("platform", "year", "band_lo",
                    F.try_element_at(hi_by_lo, F.col("band_lo")).alias("band_hi"),
                    "trips", "revenue", "avg_fare", "avg_miles")
            .orderBy("platform", "year", "band_lo"))


def fare_per_mile_by_borough(trips: DataFrame) -> DataFrame:
    """Base fare per mile driven, per pickup borough (NULL is a group) and year."""
    return (trips.groupBy("pickup_borough", "year")
            .agg(F.count(_one()).alias("trips"), F.sum("trip_miles").alias("miles"),
                 F.sum("base_passenger_fare").alias("fare"))
            .withColumn("fare_per_mile", F.col("fare") / F.col("miles"))
            .orderBy("year", F.asc_nulls_first("pickup_borough")))


def driver_pay_by_month(raw: DataFrame) -> DataFrame:
    """What drivers earn against what riders pay, per period and platform; all ratios are ratios of sums.

    Takes raw trips with every column. Repeats of a trip count once, with the highest pay and duration.
    """
    paid = keep_valid(raw).where(positive("trip_time") & F.col("driver_pay").isNotNull() & ~F.isnan("driver_pay"))
    trips = paid.groupBy(*TRIP_KEY_COLUMNS).agg(F.max("driver_pay").alias("pay"), F.max("trip_time").alias("seconds"))
    return (trips.groupBy("year", "month", platform_name("hvfhs_license_num").alias("platform"))
            .agg(F.count(_one()).alias("trips"), F.sum("base_passenger_fare").alias("fares"),
                 F.sum("pay").alias("driver_pay"), F.sum("seconds").alias("seconds"), F.sum("trip_miles").alias("miles"))
            .select("year", "month", "platform", "trips", "fares", "driver_pay",
                    (F.col("driver_pay") / F.col("fares")).alias("pay_share"),
                    (F.col("driver_pay") / (F.col("seconds") / 3600)).alias("pay_per_hour"),
                    (F.col("driver_pay") / F.col("miles")).alias("pay_per_mile"))
            .orderBy("year", "month", "platform"))


def demand_alerts_by_borough(trips: DataFrame, weeks: int = 8) -> DataFrame:
    """Days on which a borough has less than half or more than twice its usual trips.

    ``usual`` is the mean of the same weekday in the ``weeks`` weeks before; earlier days aren't judged. Every
    borough has every day from the first to the last pickup of all trips, so a day without trips is found too.
    Trips without a borough are one group.
    """
    counts = trips.groupBy("pickup_borough", F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    first, last = trips.agg(F.min(F.to_date("pickup_datetime")), F.max(F.to_date("pickup_datetime"))).first()
    days = F.sequence(F.lit(first), F.lit(last)) if first else F.array().cast("array<date>")
    calendar = counts.select("pickup_borough").distinct().select(
        "pickup_borough", F.explode(days).alias("day"), F.lit(0).cast("long").alias("trips"))
    daily = counts.unionByName(calendar).groupBy("pickup_borough", "day").agg(F.sum("trips").alias("trips"))
    before = Window.partitionBy("pickup_borough", F.weekday("day")).orderBy("day").rowsBetween(-weeks, -1)
    judged = daily.select("*", F.sum("trips").over(before).alias("recent"), F.count("trips").over(before).alias("n")).where(F.col("n") == weeks)
    unusual = (2 * weeks * F.col("trips") < F.col("recent")) | (weeks * F.col("trips") > 2 * F.col("recent"))
    return (judged.where(unusual).select("pickup_borough", "day", "trips", (F.col("recent") / weeks).alias("usual"))
            .orderBy("day", "pickup_borough"))


def like_for_like_fares(trips: DataFrame) -> DataFrame:
    """Mean base fares of Uber and Lyft on the routes that both drive in a month.

    A route is a pickup and a drop-off zone. Each route counts by the trips that both platforms have on it
    together, so the two means differ by price and not by where the platforms drive.
    """
    of = lambda name, value: F.sum(F.when(F.col("platform") == name, value))
    routes = (trips.where(F.col("platform").isin("Uber", "Lyft")).groupBy("year", "month", "PULocationID", "DOLocationID")
              .agg(F.count(F.lit(1)).alias("trips"),
                   *[(of(name, F.col("base_passenger_fare")) / of(name, F.lit(1))).alias(name) for name in ("Uber", "Lyft")])
              .where("Uber IS NOT NULL AND Lyft IS NOT NULL"))
    mean = lambda name: F.sum(F.col(name) * F.col("trips")) / F.sum("trips")
    return (routes.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("routes"), F.sum("trips").alias("trips"), mean("Uber").alias("uber_fare"), mean("Lyft").alias("lyft_fare"))
            .withColumn("lyft_to_uber", F.col("lyft_fare") / F.col("uber_fare")).orderBy("year", "month"))


# Reference SQL (DuckDB) over trip_records and zone_lookup.
_CT = f"WITH clean_trips AS ({CLEAN_TRIPS_SQL})"
_TWD = f"WITH twd AS ({TRIPS_WITH_DROPOFF_ZONE_SQL})"

DEMAND_BY_HOUR_YEAR_SQL = f"""{_CT}
SELECT platform, year, hour, count(*) AS trips, avg(total_fare) AS avg_fare FROM clean_trips GROUP BY ALL
"""

WEEKDAY_HOUR_DEMAND_SQL = f"""{_CT}
SELECT day_of_week, hour, count(*) AS trips, avg(total_fare) AS avg_fare FROM clean_trips GROUP BY ALL
"""

SHARED_RATE_BY_MONTH_SQL = f"""{_CT}
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_trips,
       100.0 * count(*) FILTER (WHERE shared_request_flag = 'Y') / count(*) AS shared_pct
FROM clean_trips GROUP BY ALL
"""

ZONE_MONTH_REVENUE_SQL = f"""{_CT}
SELECT year, month, pickup_zone, count(*) AS trips, sum(total_fare) AS revenue,
       sum(total_fare) / count(*) AS avg_fare
FROM clean_trips GROUP BY ALL
"""

TIP_RATE_BY_PLATFORM_YEAR_SQL = f"""{_CT}
SELECT platform, year, count(*) AS trips, count(*) FILTER (WHERE tips > 0) AS tipped_trips,
       count(*) FILTER (WHERE tips > 0) / count(*) AS tip_rate,
       avg(tips) FILTER (WHERE tips > 0) AS avg_tip
FROM clean_trips GROUP BY ALL
"""

DAILY_TRIP_COUNTS_SQL = f"""{_CT}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, platform, count(*) AS trips, sum(total_fare) AS revenue
FROM clean_trips GROUP BY ALL
"""

ROLLING_7DAY_TRIPS_SQL = f"""
WITH d AS ({DAILY_TRIP_COUNTS_SQL})
SELECT a.platform, a.pickup_date, a.trips,
       (SELECT sum(b.trips) FROM d b WHERE b.platform = a.platform
          AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date) / 7.0 AS avg_7d
FROM d a
"""

MONTHLY_PLATFORM_TREND_SQL = f"""{_CT},
m AS (SELECT platform, year, month, count(*) AS trips, sum(total_fare) AS revenue,
             year * 12 + month - 1 AS idx FROM clean_trips GROUP BY ALL)
SELECT a.platform, a.year, a.month, a.trips, a.revenue, b.trips AS prev_trips,
       100.0 * (a.trips - b.trips) / b.trips AS growth_pct
FROM m a LEFT JOIN m b ON a.platform = b.platform AND a.idx = b.idx + 1
"""

PLATFORM_SHARE_BY_MONTH_SQL = f"""{_CT},
m AS (SELECT year, month, platform, count(*) AS trips, sum(total_fare) AS revenue FROM clean_trips GROUP BY ALL)
SELECT year, month, platform, trips, revenue,
       100.0 * trips / sum(trips) OVER (PARTITION BY year, month) AS trip_share_pct,
       100.0 * revenue / sum(revenue) OVER (PARTITION BY year, month) AS revenue_share_pct
FROM m
"""

PLATFORM_YEAR_OVER_YEAR_SQL = f"""
WITH p AS ({PLATFORM_BY_YEAR_SQL})
SELECT a.platform, a.year, a.total_trips, a.total_revenue, b.total_trips AS prev_trips,
       b.total_revenue AS prev_revenue,
       100.0 * (a.total_trips - b.total_trips) / b.total_trips AS trips_growth_pct,
       100.0 * (a.total_revenue - b.total_revenue) / b.total_revenue AS revenue_growth_pct
FROM p a LEFT JOIN p b ON a.platform = b.platform AND a.year = b.year + 1
"""

LATE_PICKUPS_BY_PERIOD_SQL = f"""{_CT}
SELECT year, month, count(*) AS trips,
       count(*) FILTER (WHERE pickup_datetime < make_timestamp(year, month, 1, 0, 0, 0)) AS before_period,
       count(*) FILTER (WHERE pickup_datetime >= make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS after_period,
       min(pickup_datetime) AS earliest_pickup, max(pickup_datetime) AS latest_pickup
FROM clean_trips GROUP BY ALL
"""

UNKNOWN_ZONE_TRIPS_SQL = f"""{_CT}, zones AS ({ZONES_SQL})
SELECT PULocationID, count(*) AS trips,
       EXISTS (SELECT 1 FROM zones z WHERE z.LocationID = c.PULocationID) AS in_catalogue
FROM clean_trips c WHERE pickup_zone IS NULL GROUP BY PULocationID
"""

BOROUGH_FLOW_MATRIX_SQL = f"""{_TWD}
SELECT year, pickup_borough, dropoff_borough, count(*) AS trips, sum(total_fare) AS revenue FROM twd GROUP BY ALL
"""

BOROUGH_HOURLY_PROFILE_SQL = f"""{_CT},
b AS (SELECT pickup_borough, hour, count(*) AS trips FROM clean_trips GROUP BY ALL)
SELECT pickup_borough, hour, trips, 100.0 * trips / sum(trips) OVER (PARTITION BY pickup_borough) AS share_pct FROM b
"""

TOP_ROUTES_BY_YEAR_SQL = f"""{_TWD},
p AS (SELECT year, pickup_zone, dropoff_zone, count(*) AS trips FROM twd
      WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY ALL)
SELECT year, pickup_zone, dropoff_zone, trips, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY trips DESC, pickup_zone, dropoff_zone) AS position FROM p)
WHERE position <= 20
"""

DROPOFF_TOP_ZONES_BY_MONTH_SQL = f"""{_TWD},
c AS (SELECT year, month, dropoff_zone, count(*) AS trips FROM twd GROUP BY ALL)
SELECT year, month, dropoff_zone, trips, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year, month ORDER BY trips DESC) AS rnk FROM c)
WHERE rnk <= 10
"""

ZONE_RANK_CHANGES_SQL = f"""
WITH t AS (SELECT *, year * 12 + month - 1 AS idx FROM ({TOP_ZONES_BY_MONTH_SQL}))
SELECT a.year, a.month, a.pickup_zone, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM t a LEFT JOIN t b ON a.idx = b.idx + 1 AND a.pickup_zone IS NOT DISTINCT FROM b.pickup_zone
"""

TRIP_DISTANCE_BANDS_SQL = f"""{_CT},
b AS (SELECT *, CAST(CASE WHEN trip_miles >= 50 THEN 50 WHEN trip_miles >= 20 THEN 20 WHEN trip_miles >= 10 THEN 10
                          WHEN trip_miles >= 5 THEN 5 WHEN trip_miles >= 2 THEN 2 WHEN trip_miles >= 1 THEN 1
                          ELSE 0 END AS DOUBLE) AS band_lo FROM clean_trips)
SELECT platform, year, band_lo,
       CAST(CASE band_lo WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 5 WHEN 5 THEN 10
                         WHEN 10 THEN 20 WHEN 20 THEN 50 END AS DOUBLE) AS band_hi,
       count(*) AS trips, sum(total_fare) AS revenue, avg(total_fare) AS avg_fare, avg(trip_miles) AS avg_miles
FROM b GROUP BY platform, year, band_lo
"""

FARE_PER_MILE_BY_BOROUGH_SQL = f"""{_CT}
SELECT pickup_borough, year, count(*) AS trips, sum(trip_miles) AS miles, sum(base_passenger_fare) AS fare,
       sum(base_passenger_fare) / sum(trip_miles) AS fare_per_mile
FROM clean_trips GROUP BY ALL
"""

DRIVER_PAY_BY_MONTH_SQL = """
WITH paid AS (
  SELECT hvfhs_license_num, year, month, base_passenger_fare, trip_miles, max(driver_pay) AS pay, max(trip_time) AS seconds
  FROM trip_records
  WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND base_passenger_fare > 0 AND NOT isnan(base_passenger_fare) AND trip_miles > 0 AND NOT isnan(trip_miles)
    AND trip_time > 0 AND driver_pay IS NOT NULL AND NOT isnan(driver_pay)
  GROUP BY hvfhs_license_num, pickup_datetime, PULocationID, DOLocationID, trip_miles, base_passenger_fare,
           CASE WHEN isnan(tips) THEN NULL ELSE tips END, shared_request_flag, year, month)
SELECT year, month, CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Other' END AS platform,
       count(*) AS trips, sum(base_passenger_fare) AS fares, sum(pay) AS driver_pay,
       sum(pay) / sum(base_passenger_fare) AS pay_share, sum(pay) / (sum(seconds) / 3600.0) AS pay_per_hour,
       sum(pay) / sum(trip_miles) AS pay_per_mile
FROM paid GROUP BY ALL
"""

DEMAND_ALERTS_BY_BOROUGH_SQL = f"""{_CT}, counts AS (
  SELECT pickup_borough, CAST(pickup_datetime AS DATE) AS day, count(*) AS trips FROM clean_trips GROUP BY ALL),
calendar AS (
  SELECT b.pickup_borough, CAST(d.day AS DATE) AS day FROM (SELECT DISTINCT pickup_borough FROM counts) b,
    (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM counts) d),
daily AS (
  SELECT k.pickup_borough, k.day, coalesce(c.trips, 0) AS trips
  FROM calendar k LEFT JOIN counts c ON c.day = k.day AND c.pickup_borough IS NOT DISTINCT FROM k.pickup_borough),
judged AS (
  SELECT t.pickup_borough, t.day, t.trips, avg(b.trips) AS usual
  FROM daily t JOIN daily b ON b.pickup_borough IS NOT DISTINCT FROM t.pickup_borough
    AND t.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL HAVING count(*) = 8)
SELECT * FROM judged WHERE trips < usual / 2 OR trips > usual * 2
"""

LIKE_FOR_LIKE_FARES_SQL = f"""{_CT}, fares AS (
  SELECT year, month, PULocationID, DOLocationID, platform, count(*) AS n, avg(base_passenger_fare) AS fare
  FROM clean_trips GROUP BY ALL),
routes AS (
  SELECT u.year, u.month, u.n + l.n AS n, u.fare AS uber, l.fare AS lyft
  FROM (SELECT * FROM fares WHERE platform = 'Uber') u JOIN (SELECT * FROM fares WHERE platform = 'Lyft') l
  USING (year, month, PULocationID, DOLocationID))
SELECT year, month, count(*) AS routes, CAST(sum(n) AS BIGINT) AS trips, sum(n * uber) / sum(n) AS uber_fare,
       sum(n * lyft) / sum(n) AS lyft_fare, sum(n * lyft) / sum(n * uber) AS lyft_to_uber
FROM routes GROUP BY year, month
"""
