"""Jobs against their reference SQL (run by DuckDB) on the small and the odd tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from ridelake import jobs
from ridelake.operators import approx, cleaning, dashboard, exploration, ingest, lake, marts, riders, trends
from ridelake.plans import pipeline
from ridelake.sources import readers
from ridelake.streaming import ingest_monitor, trips as trip_streams
from tests.conftest import data_dir

TABLES = ["trip_records", "early_trip_records", "zone_lookup", "ingest_log", "lake_objects"]

CASES = {
    "clean_trips": (jobs.clean_trips, cleaning.CLEAN_TRIPS_SQL),
    "trips_with_dropoff_zone": (jobs.trips_with_dropoff_zone, cleaning.TRIPS_WITH_DROPOFF_ZONE_SQL),
    "clean_quality_report": (jobs.clean_quality_report, cleaning.CLEAN_QUALITY_REPORT_SQL),
    "load_zones": (jobs.load_zones, cleaning.ZONES_SQL),
    "platform_by_year": (jobs.platform_by_year, marts.PLATFORM_BY_YEAR_SQL),
    "demand_by_hour": (jobs.demand_by_hour, marts.DEMAND_BY_HOUR_SQL),
    "borough_stats": (jobs.borough_stats, marts.BOROUGH_STATS_SQL),
    "zone_month_counts": (jobs.zone_month_counts, marts.ZONE_MONTH_COUNTS_SQL),
    "top_zones_by_month": (jobs.top_zones_by_month, marts.TOP_ZONES_BY_MONTH_SQL),
    "overview_kpis": (jobs.overview_kpis, dashboard.OVERVIEW_KPIS_SQL),
    "period_kpis": (jobs.period_kpis, dashboard.PERIOD_KPIS_SQL),
    "weighted_fare_kpis": (jobs.weighted_fare_kpis, dashboard.WEIGHTED_FARE_KPIS_SQL),
    "borough_totals": (jobs.borough_totals, dashboard.BOROUGH_TOTALS_SQL),
    "borough_year_totals": (jobs.borough_year_totals, dashboard.BOROUGH_YEAR_TOTALS_SQL),
    "platform_share": (jobs.platform_share, dashboard.PLATFORM_SHARE_SQL),
    "available_periods": (jobs.available_periods, dashboard.AVAILABLE_PERIODS_SQL),
    "platform_series": (jobs.platform_series, dashboard.PLATFORM_SERIES_SQL),
    "period_top_zones": (jobs.period_top_zones, dashboard.PERIOD_TOP_ZONES_SQL),
    "hourly_demand_for_platforms": (jobs.hourly_demand_for_platforms, dashboard.HOURLY_DEMAND_FOR_PLATFORMS_SQL),
    "read_ingest_log": (jobs.read_ingest_log, ingest.READ_INGEST_LOG_SQL),
    "ingest_kpis": (jobs.ingest_kpis, ingest.INGEST_KPIS_SQL),
    "ingest_history": (jobs.ingest_history, ingest.INGEST_HISTORY_SQL),
    "ingest_size_by_period": (jobs.ingest_size_by_period, ingest.INGEST_SIZE_BY_PERIOD_SQL),
    "ingest_latest_status": (jobs.ingest_latest_status, ingest.INGEST_LATEST_STATUS_SQL),
    "ingest_retry_summary": (jobs.ingest_retry_summary, ingest.INGEST_RETRY_SUMMARY_SQL),
    "ingest_duration_stats": (jobs.ingest_duration_stats, ingest.INGEST_DURATION_STATS_SQL),
    "raw_platform_mix": (jobs.raw_platform_mix, exploration.RAW_PLATFORM_MIX_SQL),
    "fare_histogram": (jobs.fare_histogram, exploration.FARE_HISTOGRAM_SQL),
    "hour_histogram": (jobs.hour_histogram, exploration.HOUR_HISTOGRAM_SQL),
    "raw_top_zones": (jobs.raw_top_zones, exploration.RAW_TOP_ZONES_SQL),
    "period_paths": (jobs.period_paths, lake.PERIOD_PATHS_SQL),
    "pending_periods": (jobs.pending_periods, lake.PENDING_PERIODS_SQL),
    "lake_inventory": (jobs.lake_inventory, lake.LAKE_INVENTORY_SQL),
    "ingest_lake_reconcile": (jobs.ingest_lake_reconcile, lake.INGEST_LAKE_RECONCILE_SQL),
    "valid_periods": (jobs.valid_periods, lake.VALID_PERIODS_SQL),
    "demand_by_hour_year": (jobs.demand_by_hour_year, trends.DEMAND_BY_HOUR_YEAR_SQL),
    "weekday_hour_demand": (jobs.weekday_hour_demand, trends.WEEKDAY_HOUR_DEMAND_SQL),
    "shared_rate_by_month": (jobs.shared_rate_by_month, trends.SHARED_RATE_BY_MONTH_SQL),
    "zone_month_revenue": (jobs.zone_month_revenue, trends.ZONE_MONTH_REVENUE_SQL),
    "tip_rate_by_platform_year": (jobs.tip_rate_by_platform_year, trends.TIP_RATE_BY_PLATFORM_YEAR_SQL),
    "daily_trip_counts": (jobs.daily_trip_counts, trends.DAILY_TRIP_COUNTS_SQL),
    "rolling_7day_trips": (jobs.rolling_7day_trips, trends.ROLLING_7DAY_TRIPS_SQL),
    "monthly_platform_trend": (jobs.monthly_platform_trend, trends.MONTHLY_PLATFORM_TREND_SQL),
    "platform_share_by_month": (jobs.platform_share_by_month, trends.PLATFORM_SHARE_BY_MONTH_SQL),
    "platform_year_over_year": (jobs.platform_year_over_year, trends.PLATFORM_YEAR_OVER_YEAR_SQL),
    "late_pickups_by_period": (jobs.late_pickups_by_period, trends.LATE_PICKUPS_BY_PERIOD_SQL),
    "unknown_zone_trips": (jobs.unknown_zone_trips, trends.UNKNOWN_ZONE_TRIPS_SQL),
    "borough_flow_matrix": (jobs.borough_flow_matrix, trends.BOROUGH_FLOW_MATRIX_SQL),
    "borough_hourly_profile": (jobs.borough_hourly_profile, trends.BOROUGH_HOURLY_PROFILE_SQL),
    "top_routes_by_year": (jobs.top_routes_by_year, trends.TOP_ROUTES_BY_YEAR_SQL),
    "dropoff_top_zones_by_month": (jobs.dropoff_top_zones_by_month, trends.DROPOFF_TOP_ZONES_BY_MONTH_SQL),
    "zone_rank_changes": (jobs.zone_rank_changes, trends.ZONE_RANK_CHANGES_SQL),
    "approx_heavy_pickup_zones": (jobs.approx_heavy_pickup_zones, approx.EXACT_HEAVY_PICKUP_ZONES_SQL),
    "scan_raw_month": (jobs.scan_raw_month, readers.SCAN_RAW_MONTH_SQL),
    "unify_trip_schemas": (jobs.unify_trip_schemas, readers.UNIFY_TRIP_SCHEMAS_SQL),
    "land_raw_months": (jobs.land_raw_months, pipeline.LAND_RAW_MONTHS_SQL),
    "backfill_months": (jobs.backfill_months, pipeline.BACKFILL_MONTHS_SQL),
    "refresh_marts": (jobs.refresh_marts, pipeline.REFRESH_MARTS_SQL),
    "run_period": (jobs.run_period, pipeline.RUN_PERIOD_SQL),
    "read_processed_period": (jobs.read_processed_period, pipeline.READ_PROCESSED_PERIOD_SQL),
    "stream_clean_trips": (jobs.stream_clean_trips, cleaning.CLEAN_TRIPS_SQL),
    "stream_top_zones_by_month": (jobs.stream_top_zones_by_month, marts.TOP_ZONES_BY_MONTH_SQL),
    "stream_hourly_demand": (jobs.stream_hourly_demand, trip_streams.STREAM_HOURLY_DEMAND_SQL),
    "stream_ingest_monitor": (jobs.stream_ingest_monitor, ingest_monitor.STREAM_INGEST_MONITOR_SQL),
    "trip_distance_bands": (jobs.trip_distance_bands, trends.TRIP_DISTANCE_BANDS_SQL),
    "driver_pay_by_month": (jobs.driver_pay_by_month, trends.DRIVER_PAY_BY_MONTH_SQL),
    "demand_alerts_by_borough": (jobs.demand_alerts_by_borough, trends.DEMAND_ALERTS_BY_BOROUGH_SQL),
    "like_for_like_fares": (jobs.like_for_like_fares, trends.LIKE_FOR_LIKE_FARES_SQL),
    "shareable_rides": (jobs.shareable_rides, riders.SHAREABLE_RIDES_SQL),
    "rider_wait_times": (jobs.rider_wait_times, riders.RIDER_WAIT_TIMES_SQL),
    "removable_objects": (jobs.removable_objects, lake.REMOVABLE_OBJECTS_SQL),
    "fare_per_mile_by_borough": (jobs.fare_per_mile_by_borough, trends.FARE_PER_MILE_BY_BOROUGH_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(got, want):
    a = sorted(([_norm(v) for v in r] for r in got), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in want), key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == w, (x, y)


@pytest.fixture(scope="module")
def shared_lake(spark, tmp_path_factory):
    """One lake for the module, so each scale's trips are processed once."""
    spark.conf.set("ridelake.lake.root", str(tmp_path_factory.mktemp("lake")))
    yield
    spark.conf.unset("ridelake.lake.root")


def duck(scale: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(scale)}/{t}.parquet'")
    return con


# Jobs that never read the zone catalogue.
WITHOUT_ZONES = {
    "driver_pay_by_month", "removable_objects",
    "clean_quality_report", "read_ingest_log", "ingest_kpis", "ingest_history", "ingest_size_by_period",
    "ingest_latest_status", "ingest_retry_summary", "ingest_duration_stats", "raw_platform_mix",
    "fare_histogram", "hour_histogram", "period_paths", "pending_periods", "lake_inventory",
    "ingest_lake_reconcile", "valid_periods", "scan_raw_month", "unify_trip_schemas", "land_raw_months",
    "stream_ingest_monitor",
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, shared_lake, scale, name):
    job, sql = CASES[name]
    if scale == "odd" and name not in WITHOUT_ZONES:
        # The odd catalogue lists some zone ids twice with different names: jobs must refuse it.
        with pytest.raises(ValueError, match="conflicting"):
            job(spark, data_dir(scale)).collect()
        return
    df = job(spark, data_dir(scale))
    want = duck(scale).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want.columns]
    assert_same_rows([tuple(r) for r in df.collect()], want.fetchall())
