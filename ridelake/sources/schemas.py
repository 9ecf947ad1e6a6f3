"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight trip columns the jobs read, in file order.
RAW_TRIP_COLUMNS = [
    "hvfhs_license_num", "pickup_datetime", "PULocationID", "DOLocationID",
    "trip_miles", "base_passenger_fare", "tips", "shared_request_flag",
]
PERIOD_COLUMNS = ["year", "month"]
# Columns whose equality defines a repeated trip.
TRIP_KEY_COLUMNS = RAW_TRIP_COLUMNS + PERIOD_COLUMNS

RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

PROCESSED_TRIP_SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + [
    T.StructField("platform", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("total_fare", T.DoubleType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("pickup_borough", T.StringType()),
])
PROCESSED_TRIP_COLUMNS = PROCESSED_TRIP_SCHEMA.fieldNames()

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
])

INGEST_LOG_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("file_size_mb", T.DoubleType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
])

TYPED_INGEST_LOG_SCHEMA = T.StructType(INGEST_LOG_SCHEMA.fields[:-1] + [
    T.StructField("ingested_at", T.TimestampNTZType()),
])

LAKE_OBJECT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

MART_SCHEMAS = {
    "platform_by_year": T.StructType([
        T.StructField("platform", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_miles", T.DoubleType()),
        T.StructField("shared_trips", T.LongType()),
    ]),
    "demand_by_hour": T.StructType([
        T.StructField("platform", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
    ]),
    "borough_stats": T.StructType([
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]),
    "top_zones_by_month": T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("trips", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]),
}
MART_NAMES = list(MART_SCHEMAS)
