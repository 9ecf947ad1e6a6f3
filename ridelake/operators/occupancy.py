"""Rides and cars at the same time: sweeps over the starts and ends of trips.

A trip is two events, one at its pickup and one at its drop-off. Events of the same moment are summed first. What is
under way then follows from running sums in two levels: over the totals of all hours, which are few, and within each
hour. So no task has to take all the events of one platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.expressions import platform_name
from ridelake.operators.cleaning import keep_valid, tasks_for
from ridelake.sources.readers import cast_to_schema
from ridelake.sources.schemas import RAW_TRIP_SCHEMA, TRIP_KEY_COLUMNS


def timed_trips(raw: DataFrame, tasks: int) -> DataFrame:
    """Valid trips with a drop-off after their pickup, each once: the trip columns and dropoff_datetime."""
    schema = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("dropoff_datetime", T.TimestampNTZType())])
    later = F.col("dropoff_datetime") > F.col("pickup_datetime")
    return (keep_valid(cast_to_schema(raw, schema)).where(later)
            .repartition(tasks, "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")
            .dropDuplicates([*TRIP_KEY_COLUMNS, "dropoff_datetime"]))


def trips_in_progress(raw: DataFrame) -> DataFrame:
    """The largest number of trips under way at one moment, and the earliest such moment, per platform and day.

    A trip counts from its pickup until just before its drop-off, over midnight and for several days if need be.
    Days without any trip under way have no row.
    """
    event = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).cast("long").alias("change"))
    both = F.array(event("pickup_datetime", 1), event("dropoff_datetime", -1))
    tasks = tasks_for(raw)
    events = timed_trips(raw, tasks).select(platform_name("hvfhs_license_num").alias("platform"), F.inline(both))
    days = events.groupBy("platform").agg(F.min(F.to_date("at")).alias("first"), F.max(F.to_date("at")).alias("last"))
    midnights = days.select("platform", F.explode(F.transform(F.sequence("first", "last"), lambda day: day.cast("timestamp_ntz"))).alias("at"), F.lit(0).cast("long").alias("change"))
    hour = ["platform", "day", "hour"]
    events = (events.unionByName(midnights).withColumns({"day": F.to_date("at"), "hour": F.hour("at")})
              .repartition(2 * tasks, *hour).groupBy(*hour, "at").agg(F.sum("change").alias("change")))
    hours = events.groupBy("platform", "day", "hour").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("platform").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("platform", "day", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("platform", "day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = events.withColumn("change", F.sum("change").over(so_far)).join(hours, ["platform", "day", "hour"])
    # The smallest pair of (minus the number, moment) is the earliest peak.
    peak = F.min(F.struct((-F.col("change") - F.col("before")).alias("less"), "at"))
    return (level.groupBy("platform", "day").agg(peak.alias("peak")).where("peak.less < 0")
            .select("platform", "day", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
            .orderBy("platform", "day"))


def cars_needed_by_zone(raw: DataFrame) -> DataFrame:
    """The fewest cars that must stand in a zone when a day starts so that each of its pickups finds one.

    Cars dropped off there earlier that day, or at the very moment of a pickup, can serve it. Each day is judged for
    itself; events of an hour are swept together, so a busy zone is spread over many tasks.
    """
    trips = timed_trips(raw, tasks_for(raw))
    event = lambda zone, at, taken: F.struct(F.col(zone).alias("LocationID"), F.col(at).alias("at"), F.lit(taken).cast("long").alias("taken"))
    events = (trips.select(F.inline(F.array(event("PULocationID", "pickup_datetime", 1), event("DOLocationID", "dropoff_datetime", -1))))
              .groupBy("LocationID", "at").agg(F.sum("taken").alias("taken"), F.count_if(F.col("taken") > 0).alias("pickups"), F.count_if(F.col("taken") < 0).alias("dropoffs"))
              .withColumns({"day": F.to_date("at"), "hour": F.hour("at")}))
    so_far = Window.partitionBy("LocationID", "day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (events.withColumn("short", F.sum("taken").over(so_far)).groupBy("LocationID", "day", "hour")
             .agg(F.max("short").alias("short"), *[F.sum(c).alias(c) for c in ("taken", "pickups", "dropoffs")]))
    earlier = Window.partitionBy("LocationID", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    short = F.col("short") + F.coalesce(F.sum("taken").over(earlier), F.lit(0))
    return (hours.withColumn("short", short).groupBy("LocationID", "day")
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.max("short"), F.lit(0).cast("long")).alias("cars_needed"))
            .orderBy("LocationID", "day"))
