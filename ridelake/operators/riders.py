"""How long riders wait, and which rides they could have shared.

Both follow from running counts in two levels, first inside a short stretch of time and then over all stretches, which
are few. So no task has to take all the trips of a busy route or zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.cleaning import CLEAN_TRIPS_SQL, ZONES_SQL, keep_valid, tasks_for
from ridelake.sources.readers import cast_to_schema, zone_role
from ridelake.sources.schemas import RAW_TRIP_SCHEMA, TRIP_KEY_COLUMNS

#: Trips on the same route can share a car when their pickups are at most this far apart.
SHARING_MINUTES = 5


def _chains(spans: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Joins spans (first, last, trips) of the same keys when the next begins at most ``minutes`` after the last."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    apart = F.col("first") > F.lag("last").over(order) + F.make_dt_interval(mins=F.lit(minutes))
    numbered = spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_chain", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_chain").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))


def shareable_rides(trips: DataFrame, minutes: int = SHARING_MINUTES) -> DataFrame:
    """Per platform and pickup zone, the trips that could share a car with another, and the cars that pairs would save.

    ``trips`` are cleaned trips. Pickups of a route form chains without a gap of more than ``minutes``. In a chain of n
    trips each can share with a neighbour, and floor(n / 2) pairs are the most. Chains are found within each
    hour first; what is left of an hour is a handful of chains, which are then joined over the hours.
    """
    route = ["platform", "PULocationID", "DOLocationID"]
    at = F.col("pickup_datetime")
    single = trips.select(*route, F.to_date(at).alias("day"), F.hour(at).alias("hour"), at.alias("first"), at.alias("last"), F.lit(1).alias("trips"))
    tasks = tasks_for(trips)
    hourly = _chains(single.repartition(tasks, *route, "day", "hour"), [*route, "day", "hour"], minutes)
    chains = _chains(hourly.repartition(tasks, *route), route, minutes)
    n = F.col("trips")
    return (chains.groupBy("platform", "PULocationID")
            .agg(F.sum(n).alias("trips"), F.sum(F.when(n > 1, n).otherwise(0)).alias("shareable"), F.sum(F.floor(n / 2)).alias("cars_saved"))
            .orderBy("platform", "PULocationID"))


def rider_wait_times(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the seconds from request to pickup, per pickup zone name and hour.

    Valid trips with a request not later than their pickup count, equal ones once with their latest request. Both
    figures are waits that occur. Waits are counted by value within each whole second, then over the seconds.
    """
    schema = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("request_datetime", T.TimestampNTZType())])
    asked = (keep_valid(cast_to_schema(raw, schema)).where(F.col("request_datetime") <= F.col("pickup_datetime"))
             .groupBy(*TRIP_KEY_COLUMNS).agg(F.max("request_datetime").alias("request_datetime")))
    wait = (F.col("pickup_datetime") - F.col("request_datetime")).cast("interval second").cast("decimal(18,6)")
    group = ["pickup_zone", "hour"]
    waits = (asked.select("PULocationID", F.hour("pickup_datetime").alias("hour"), wait.alias("wait"))
             .join(zone_role(zones, "pickup"), "PULocationID", "left")
             .groupBy(*group, F.floor("wait").alias("second"), "wait").agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = waits.groupBy(*group, "second").agg(F.sum("n").alias("n"))
    seconds = seconds.select(F.col("pickup_zone").alias("_zone"), F.col("hour").alias("_hour"), F.col("second").alias("_second"),
                             F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("trips"))
    inside = Window.partitionBy(*group, "second").orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("pickup_zone").eqNullSafe(F.col("_zone")) & (F.col("hour") == F.col("_hour")) & (F.col("second") == F.col("_second"))
    ranked = waits.withColumn("upto", F.sum("n").over(inside)).join(seconds, same).withColumn("upto", F.col("upto") + F.col("before"))
    reached = lambda tenths: F.min(F.when(F.col("upto") * 10 >= F.col("trips") * tenths, F.col("wait"))).cast("double")
    return (ranked.groupBy(*group).agg(F.max("trips").alias("trips"), reached(5).alias("median_wait_s"), reached(9).alias("p90_wait_s"))
            .orderBy(*group))


# Reference SQL (DuckDB) over trip_records and zone_lookup.
SHAREABLE_RIDES_SQL = f"""
WITH gaps AS (
  SELECT platform, PULocationID, DOLocationID, pickup_datetime,
         coalesce(pickup_datetime > lag(pickup_datetime) OVER route + INTERVAL 5 MINUTE, true) AS starts
  FROM ({CLEAN_TRIPS_SQL}) WINDOW route AS (PARTITION BY platform, PULocationID, DOLocationID ORDER BY pickup_datetime)),
chains AS (
  SELECT platform, PULocationID, count(*) AS n FROM (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY platform, PULocationID, DOLocationID
      ORDER BY pickup_datetime RANGE UNBOUNDED PRECEDING) AS chain FROM gaps)
  GROUP BY platform, PULocationID, DOLocationID, chain)
SELECT platform, PULocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS shareable,
       CAST(sum(n // 2) AS BIGINT) AS cars_saved
FROM chains GROUP BY platform, PULocationID
"""

RIDER_WAIT_TIMES_SQL = f"""
WITH zones AS ({ZONES_SQL}),
asked AS (
  SELECT PULocationID, pickup_datetime, max(request_datetime) AS request_datetime
  FROM (SELECT * REPLACE (CASE WHEN isnan(tips) THEN NULL ELSE tips END AS tips) FROM trip_records)
  WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND base_passenger_fare > 0 AND NOT isnan(base_passenger_fare) AND trip_miles > 0 AND NOT isnan(trip_miles)
    AND request_datetime <= pickup_datetime
  GROUP BY {", ".join(TRIP_KEY_COLUMNS)})
SELECT Zone AS pickup_zone, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       quantile_disc(epoch_us(pickup_datetime) - epoch_us(request_datetime), 0.5) / 1e6 AS median_wait_s,
       quantile_disc(epoch_us(pickup_datetime) - epoch_us(request_datetime), 0.9) / 1e6 AS p90_wait_s
FROM asked LEFT JOIN zones ON PULocationID = LocationID GROUP BY ALL
"""
