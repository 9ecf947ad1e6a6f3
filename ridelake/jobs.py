"""Runnable jobs: each takes a SparkSession and the folder of input tables.

The folder holds one Parquet table per name (``trip_records``,
``early_trip_records``, ``zone_lookup``, ``ingest_log``, ``lake_objects``).
Jobs that write use the lake given by ``ridelake.lake.root`` or, by default, a
per-application lake inside the shared ``spark.checkpoint.dir`` folder.
Reports over cleaned trips read the processed layer, processing any period
that is not done yet, so de-duplication runs once per period, not per report.
"""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import (
    approx,
    cleaning,
    dashboard,
    exploration,
    ingest,
    lake,
    marts,
    models,
    network,
    occupancy,
    riders,
    trends,
)
from ridelake.operators.cleaning import add_dropoff_zone
from ridelake.plans import compaction, freshness, history, pipeline, summaries
from ridelake.sources import files, readers
from ridelake.sources.layers import (
    Lake,
    lake_for,
    mart_is_current,
    read_mart,
    read_processed,
)
from ridelake.streaming import ingest_monitor, trips as trip_streams

DEFAULT_MONTH = (2024, 1)

# Jobs started from several threads of one application share a lake; one
# lock per lake serialises the writes to it (processed layer, marts, raw).
_LOCKS: dict[str, threading.RLock] = defaultdict(threading.RLock)
_LOCKS_GUARD = threading.Lock()


def _lock(key: str) -> threading.RLock:
    with _LOCKS_GUARD:
        return _LOCKS[key]
EXPLORATION_MONTH = (2023, 1)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return readers.read_table(spark, tables_dir, name)


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.load_zones(spark, readers.table_path(tables_dir, "zone_lookup"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.scan_trips(spark, readers.table_path(tables_dir, "trip_records"))


def _raw_month(spark: SparkSession, tables_dir: str, period=EXPLORATION_MONTH) -> DataFrame:
    return readers.scan_raw_month(spark, readers.table_path(tables_dir, "trip_records"), *period)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_ingest_log(spark, readers.table_path(tables_dir, "ingest_log"))


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "lake_objects")


def _lake(spark: SparkSession, tables_dir: str) -> Lake:
    return lake_for(spark, tables_dir)


def _sources(tables_dir: str) -> list[str]:
    """What the processed layer is built from."""
    return [readers.table_path(tables_dir, "trip_records"), readers.table_path(tables_dir, "zone_lookup")]


def _ensure_processed(spark: SparkSession, tables_dir: str, force: bool = False, periods=None) -> Lake:
    """The lake, with every month (or the given ones) processed from the sources as they are now."""
    lk = _lake(spark, tables_dir)
    with _lock(lk.root):
        freshness.bring_up_to_date(spark, _raw(spark, tables_dir), lambda: _zones(spark, tables_dir), lk,
                                   _sources(tables_dir), force, periods)
    return lk


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips of every period, from the processed layer (filled in if needed)."""
    return read_processed(spark, _ensure_processed(spark, tables_dir).processed)


def _mart(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored mart; when a processed period is newer, all marts are rebuilt first, from one scan of that period."""
    lk = _ensure_processed(spark, tables_dir)
    with _lock(lk.root):
        if not mart_is_current(spark, lk.output, name, lk.processed):
            summaries.refresh_marts(spark, lk)
    return read_mart(spark, lk.output, name)


# Sources, sinks and lake jobs.

def scan_raw_month(spark, tables_dir, year=DEFAULT_MONTH[0], month=DEFAULT_MONTH[1]):
    """One period of raw trips: the eight trip columns plus period, typed, nothing cleaned."""
    return _raw_month(spark, tables_dir, (year, month))


def table_profile(spark, tables_dir):
    """Each column of the stored trip table with its SQL type and the table's row count."""
    return readers.table_profile(_table(spark, tables_dir, "trip_records"))


def unify_trip_schemas(spark, tables_dir):
    """Current and older trip files read as one table with the declared trip schema."""
    return readers.unify_trip_schemas(_table(spark, tables_dir, "trip_records"),
                                      _table(spark, tables_dir, "early_trip_records"))


def load_zones(spark, tables_dir):
    """The validated zone catalogue (missing-value tokens as NULL, one row per zone id)."""
    return _zones(spark, tables_dir).orderBy("LocationID")


def read_ingest_log(spark, tables_dir):
    """The load log with its ISO-8601 attempt times parsed."""
    return readers.typed_ingest_log(_log(spark, tables_dir))


def clean_trips(spark, tables_dir):
    """Clean every period, replace it in the processed layer, and read the layer back."""
    return read_processed(spark, _ensure_processed(spark, tables_dir, force=True).processed)


def read_processed_period(spark, tables_dir, year=DEFAULT_MONTH[0], month=DEFAULT_MONTH[1]):
    """Processed trips of one month (or of every month when year or month is None)."""
    one = [(year, month)] if year is not None and month is not None else None
    return read_processed(spark, _ensure_processed(spark, tables_dir, periods=one).processed, year, month)


def trips_with_dropoff_zone(spark, tables_dir):
    """Cleaned trips with the drop-off zone and borough added."""
    return add_dropoff_zone(_processed(spark, tables_dir), _zones(spark, tables_dir))


def clean_quality_report(spark, tables_dir):
    """Per period, raw rows removed by each cleaning rule and rows kept."""
    raw = _raw(spark, tables_dir)
    lk = _lake(spark, tables_dir)
    kept = None
    # Reuse the processed layer's row counts while it is up to date (no cleaning is triggered: the
    # report needs no zone catalogue).
    if freshness.is_current(spark, lk, _sources(tables_dir)):
        kept = (read_processed(spark, lk.processed).groupBy("year", "month")
                .agg(F.count(F.lit(1)).alias("kept")))
    return cleaning.clean_quality_report(raw, kept).orderBy("year", "month")


def land_raw_months(spark, tables_dir):
    """Copy each source month into the raw layer unless the listing has it; log every attempt."""
    lk = _lake(spark, tables_dir)
    source = _table(spark, tables_dir, "trip_records")
    with _lock(lk.root):
        out = pipeline.land_raw_months(spark, source, _listing(spark, tables_dir), lk)
    return out.orderBy("year", "month")


def backfill_months(spark, tables_dir, periods=None):
    """Clean and write a list of months (default: every source month), one outcome per month."""
    lk, raw, zones = _lake(spark, tables_dir), _raw(spark, tables_dir), _zones(spark, tables_dir)
    with _lock(lk.root):
        digests = freshness.month_digests(raw, zones)
        changed = freshness.changed_months(spark, lk, digests)
        out = pipeline.backfill_months(spark, raw, zones, lk.processed, periods, redo=changed)
        freshness.record(spark, lk, digests, [(r["year"], r["month"]) for r in out.where("status = 'SUCCESS'").collect()])
    return out.orderBy("year", "month")


def pending_periods(spark, tables_dir, force=False):
    """Months with raw input but no completed processed output."""
    return lake.pending_periods(_listing(spark, tables_dir), force)


def resume_stopped_periods(spark, tables_dir):
    """Months whose processing stopped part-way, rebuilt from raw in the layer of the whole history.

    The listing names months of the older extract too, which the reports don't cover.
    """
    lk = _lake(spark, tables_dir).history
    with _lock(lk.root):
        return pipeline.resume_stopped_periods(spark, _listing(spark, tables_dir), unify_trip_schemas(spark, tables_dir),
                                               _zones(spark, tables_dir), lk.processed)


def reprocess_stale_periods(spark, tables_dir):
    """Months whose raw file is newer than their processed output, redone in the layer of the whole history."""
    lk = _lake(spark, tables_dir).history
    with _lock(lk.root):
        return history.reprocess_stale_periods(spark, _listing(spark, tables_dir), unify_trip_schemas(spark, tables_dir),
                                               _zones(spark, tables_dir), lk)


def removable_objects(spark, tables_dir):
    """Objects of the lake that readers must not use: leftovers of stopped writes and superseded mart files."""
    return lake.removable_objects(_listing(spark, tables_dir))


def refresh_marts(spark, tables_dir):
    """Rebuild and replace the four marts from every processed month."""
    lk = _ensure_processed(spark, tables_dir)
    with _lock(lk.root):
        return summaries.refresh_marts(spark, lk)


def run_period(spark, tables_dir, year=DEFAULT_MONTH[0], month=DEFAULT_MONTH[1], force=False):
    """One month end to end: land, clean and write, rebuild the marts over all months, report."""
    lk = _ensure_processed(spark, tables_dir)
    with _lock(lk.root):
        return pipeline.run_period(spark, _table(spark, tables_dir, "trip_records"),
                                   _zones(spark, tables_dir), lk, year, month, force=force)


def compact_processed_months(spark, tables_dir):
    """Merge small files of the processed layer; trips and files of every month afterwards."""
    lk = _ensure_processed(spark, tables_dir)
    with _lock(lk.root):
        if compaction.crowded_months(spark, lk.processed):
            with freshness.rewriting(spark, lk):
                compaction.compact_months(spark, lk.processed)
        return compaction.files_by_month(spark, lk.processed)


def lake_inventory(spark, tables_dir):
    """Files, size and completeness per layer and expected month, gaps included."""
    return lake.lake_inventory(_listing(spark, tables_dir))


def period_paths(spark, tables_dir):
    """Lake object keys split into layer, period and file name, with the canonical folder."""
    return lake.period_paths(_listing(spark, tables_dir))


def valid_periods(spark, tables_dir, first_year=2021, last_year=2026, as_of=(2027, 1)):
    """Load-log rows whose period is a real, loadable month, not after the month ``as_of``."""
    return lake.valid_periods(_log(spark, tables_dir), first_year, last_year, as_of)


def ingest_lake_reconcile(spark, tables_dir):
    """Months where the load log and the raw layer disagree."""
    return lake.ingest_lake_reconcile(_log(spark, tables_dir), _listing(spark, tables_dir))


# Marts.

def platform_by_year(spark, tables_dir):
    """Mart: trips, revenue, mean fare and distance, shared rides per platform and year."""
    return _mart(spark, tables_dir, "platform_by_year").orderBy("year", "platform")


def demand_by_hour(spark, tables_dir):
    """Mart: trips and mean total fare per platform and pickup hour."""
    return _mart(spark, tables_dir, "demand_by_hour").orderBy("platform", "hour")


def borough_stats(spark, tables_dir):
    """Mart: trips and revenue per pickup borough and year."""
    return _mart(spark, tables_dir, "borough_stats").orderBy(F.desc("trips"))


def top_zones_by_month(spark, tables_dir):
    """Mart: the ten busiest pickup zones of each month, ties kept."""
    return _mart(spark, tables_dir, "top_zones_by_month")


def zone_month_counts(spark, tables_dir):
    """Trips per month and pickup zone name."""
    return marts.zone_month_counts(_processed(spark, tables_dir))


# Dashboard figures over the stored marts.

def overview_kpis(spark, tables_dir):
    """Headline figures from the stored platform mart."""
    return dashboard.overview_kpis(_mart(spark, tables_dir, "platform_by_year"))


def period_kpis(spark, tables_dir, year=None, platforms=dashboard.DEFAULT_PLATFORMS, month=None):
    """Figures for one year and platform set from the stored platform mart, which can't tell a ``month`` apart."""
    return dashboard.period_kpis(_mart(spark, tables_dir, "platform_by_year"), year, platforms)


def weighted_fare_kpis(spark, tables_dir):
    """Trips and revenue with both the unweighted and the per-trip mean fare."""
    return dashboard.weighted_fare_kpis(_mart(spark, tables_dir, "platform_by_year"))


def borough_totals(spark, tables_dir):
    """Trips per named borough over all years, smallest first."""
    return dashboard.borough_totals(_mart(spark, tables_dir, "borough_stats"))


def borough_year_totals(spark, tables_dir, year=None):
    """Trips per named borough in one year, smallest first."""
    return dashboard.borough_year_totals(_mart(spark, tables_dir, "borough_stats"),
                                         _mart(spark, tables_dir, "platform_by_year"), year)


def platform_share(spark, tables_dir):
    """Each platform's share of all trips."""
    return dashboard.platform_share(_mart(spark, tables_dir, "platform_by_year"))


def available_periods(spark, tables_dir):
    """Selectable years and months with Spanish month names and the default."""
    return dashboard.available_periods(_mart(spark, tables_dir, "platform_by_year"),
                                       _mart(spark, tables_dir, "top_zones_by_month"))


def platform_series(spark, tables_dir, platforms=None):
    """Per-platform chart series: trips and mean fare by year, trips by hour."""
    return dashboard.platform_series(_mart(spark, tables_dir, "platform_by_year"),
                                     _mart(spark, tables_dir, "demand_by_hour"), platforms)


def period_top_zones(spark, tables_dir, year=None, month=None, k=10):
    """The k busiest named pickup zones of one month, ten at most."""
    return dashboard.period_top_zones(_mart(spark, tables_dir, "top_zones_by_month"),
                                      _mart(spark, tables_dir, "platform_by_year"), year, month, k)


def hourly_demand_for_platforms(spark, tables_dir, platforms=dashboard.DEFAULT_PLATFORMS, year=None, month=None):
    """The hourly mart for a set of platforms; it pools all periods, so ``year`` and ``month`` change nothing."""
    return dashboard.hourly_demand_for_platforms(_mart(spark, tables_dir, "demand_by_hour"), platforms)


def platform_summary_table(spark, tables_dir):
    """The platform mart formatted for display under Spanish headers."""
    return dashboard.platform_summary_table(_mart(spark, tables_dir, "platform_by_year"))


# Rides and cars at the same time.

def trips_in_progress(spark, tables_dir):
    """The most rides under way at once, per platform and day."""
    return occupancy.trips_in_progress(_table(spark, tables_dir, "trip_records"))


def shareable_rides(spark, tables_dir):
    """Trips that could share a car with another on the same route, per platform and pickup zone."""
    return riders.shareable_rides(_processed(spark, tables_dir))


def rider_wait_times(spark, tables_dir):
    """Median and 90th percentile of the wait for a ride, per pickup zone and hour."""
    return riders.rider_wait_times(_table(spark, tables_dir, "trip_records"), _zones(spark, tables_dir))


def cars_needed_by_zone(spark, tables_dir):
    """Cars that each zone needs at the start of each day to serve its pickups."""
    return occupancy.cars_needed_by_zone(_table(spark, tables_dir, "trip_records"))


def demand_alerts_by_borough(spark, tables_dir):
    """Days on which a borough has less than half or more than twice its usual trips."""
    return trends.demand_alerts_by_borough(_processed(spark, tables_dir))


# Load-log reports.

def ingest_log_json_round_trip(spark, tables_dir):
    """The load log, written as JSON Lines and read back, together with older logs kept as JSON arrays."""
    lk = _lake(spark, tables_dir)
    with _lock(lk.root):
        return history.load_log_history(spark, _log(spark, tables_dir), _table(spark, tables_dir, "old_ingest_logs"), lk)


def ingest_kpis(spark, tables_dir):
    """Attempts, successes, errors and gigabytes loaded."""
    found = files.exists(spark, readers.table_path(tables_dir, "ingest_log"))
    return ingest.ingest_kpis(_log(spark, tables_dir)).where(F.lit(found))  # no figures without a log


def ingest_history(spark, tables_dir):
    """The load history as a display table, newest first."""
    return ingest.ingest_history(readers.typed_ingest_log(_log(spark, tables_dir)))


def ingest_size_by_period(spark, tables_dir):
    """Megabytes loaded per month label and status."""
    return ingest.ingest_size_by_period(_log(spark, tables_dir))


def ingest_latest_status(spark, tables_dir):
    """Outcome of each month's latest load attempt."""
    return ingest.ingest_latest_status(readers.typed_ingest_log(_log(spark, tables_dir)))


def ingest_retry_summary(spark, tables_dir):
    """Attempts, successes, errors, first success and megabytes per month."""
    return ingest.ingest_retry_summary(readers.typed_ingest_log(_log(spark, tables_dir)))


def ingest_duration_stats(spark, tables_dir):
    """Attempt counts, durations and throughput per status."""
    return ingest.ingest_duration_stats(_log(spark, tables_dir))


# Exploration of one raw month.

def sample_trips(spark, tables_dir, n=50_000, seed=42, year=EXPLORATION_MONTH[0], month=EXPLORATION_MONTH[1]):
    """A fixed-size, seeded sample of one raw month."""
    return exploration.sample_trips(_raw_month(spark, tables_dir, (year, month)), n, seed)


def raw_platform_mix(spark, tables_dir, year=EXPLORATION_MONTH[0], month=EXPLORATION_MONTH[1]):
    """Rows and percent per platform in one raw month (unmapped codes unnamed)."""
    return exploration.raw_platform_mix(_raw_month(spark, tables_dir, (year, month)))


def fare_histogram(spark, tables_dir, year=EXPLORATION_MONTH[0], month=EXPLORATION_MONTH[1]):
    """Histogram of base fares under 100 dollars in one raw month, 40 bins."""
    return exploration.fare_histogram(_raw_month(spark, tables_dir, (year, month)))


def hour_histogram(spark, tables_dir, year=EXPLORATION_MONTH[0], month=EXPLORATION_MONTH[1]):
    """Rows per pickup hour in one raw month."""
    return exploration.hour_histogram(_raw_month(spark, tables_dir, (year, month)))


def raw_top_zones(spark, tables_dir, year=EXPLORATION_MONTH[0], month=EXPLORATION_MONTH[1]):
    """The fifteen most frequent named pickup zones in one raw month."""
    return exploration.raw_top_zones(_raw_month(spark, tables_dir, (year, month)), _zones(spark, tables_dir))


# Analytics over cleaned trips.

def demand_by_hour_year(spark, tables_dir):
    """Trips and mean fare per platform, year and pickup hour."""
    return trends.demand_by_hour_year(_processed(spark, tables_dir))


def weekday_hour_demand(spark, tables_dir):
    """Trips and mean fare per weekday and pickup hour."""
    return trends.weekday_hour_demand(_processed(spark, tables_dir))


def shared_rate_by_month(spark, tables_dir):
    """Monthly shared-ride requests and their percent."""
    return trends.shared_rate_by_month(_processed(spark, tables_dir))


def zone_month_revenue(spark, tables_dir):
    """Trips, revenue and mean fare per month and pickup zone."""
    return trends.zone_month_revenue(_processed(spark, tables_dir))


def tip_rate_by_platform_year(spark, tables_dir):
    """Share of tipped trips and mean tip per platform and year."""
    return trends.tip_rate_by_platform_year(_processed(spark, tables_dir))


def daily_trip_counts(spark, tables_dir):
    """Trips and revenue per pickup date and platform."""
    return trends.daily_trip_counts(_processed(spark, tables_dir))


def rolling_7day_trips(spark, tables_dir):
    """Daily trips per platform with a trailing seven-day mean."""
    return trends.rolling_7day_trips(trends.daily_trip_counts(_processed(spark, tables_dir)))


def monthly_platform_trend(spark, tables_dir):
    """Monthly trips and revenue per platform with change on the month before."""
    return trends.monthly_platform_trend(_processed(spark, tables_dir))


def platform_share_by_month(spark, tables_dir):
    """Each platform's share of each month's trips and revenue."""
    return trends.platform_share_by_month(_processed(spark, tables_dir))


def platform_year_over_year(spark, tables_dir):
    """Yearly trips and revenue per platform with growth on the year before."""
    return trends.platform_year_over_year(_mart(spark, tables_dir, "platform_by_year"))


def late_pickups_by_period(spark, tables_dir):
    """Per month, kept trips picked up before or after the file's month."""
    return trends.late_pickups_by_period(_processed(spark, tables_dir))


def unknown_zone_trips(spark, tables_dir):
    """Trips without a pickup zone name per id, and whether the catalogue lists it."""
    return trends.unknown_zone_trips(_processed(spark, tables_dir), _zones(spark, tables_dir))


def borough_flow_matrix(spark, tables_dir):
    """Trips and revenue between pickup and drop-off boroughs per year."""
    return trends.borough_flow_matrix(_processed(spark, tables_dir), _zones(spark, tables_dir))


def borough_hourly_profile(spark, tables_dir):
    """Hour-of-day demand profile of each pickup borough."""
    return trends.borough_hourly_profile(_processed(spark, tables_dir))


def top_routes_by_year(spark, tables_dir):
    """The twenty busiest named zone-to-zone routes of each year."""
    return trends.top_routes_by_year(_processed(spark, tables_dir), _zones(spark, tables_dir))


def dropoff_top_zones_by_month(spark, tables_dir):
    """The ten busiest drop-off zones of each month, ties kept."""
    return trends.dropoff_top_zones_by_month(_processed(spark, tables_dir), _zones(spark, tables_dir))


def trip_distance_bands(spark, tables_dir):
    """Trips, revenue and mean fare per platform, year and distance band."""
    return trends.trip_distance_bands(_processed(spark, tables_dir))


def driver_pay_by_month(spark, tables_dir):
    """What drivers earn against what riders pay, per month and platform."""
    return trends.driver_pay_by_month(_table(spark, tables_dir, "trip_records"))


def fare_per_mile_by_borough(spark, tables_dir):
    """Base fare per mile per pickup borough and year."""
    return trends.fare_per_mile_by_borough(_processed(spark, tables_dir))


def like_for_like_fares(spark, tables_dir):
    """Mean base fares of Uber and Lyft on the routes that both drive, per month."""
    return trends.like_for_like_fares(_processed(spark, tables_dir))


def zone_rank_changes(spark, tables_dir):
    """How each ranked zone moved against the month before."""
    return trends.zone_rank_changes(_mart(spark, tables_dir, "top_zones_by_month"))


# Approximate statistics.

def approx_fare_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile fare per platform and year."""
    return approx.approx_fare_quantiles(_processed(spark, tables_dir))


def approx_distinct_routes(spark, tables_dir):
    """Approximate number of distinct zone-to-zone routes per month."""
    return approx.approx_distinct_routes(_processed(spark, tables_dir))


def approx_heavy_pickup_zones(spark, tables_dir):
    """Pickup zones holding a large share of each month's trips."""
    return approx.approx_heavy_pickup_zones(_processed(spark, tables_dir))


def approx_median_miles_by_zone(spark, tables_dir):
    """Approximate median distance per pickup zone."""
    return approx.approx_median_miles_by_zone(_processed(spark, tables_dir))


# Network and models.

def zone_pagerank(spark, tables_dir):
    """PageRank of zones in the network of trips between them."""
    return network.zone_pagerank(_processed(spark, tables_dir))


def fare_model(spark, tables_dir):
    """Fit and evaluate a base-fare regression; the fitted model is stored in the lake."""
    return models.fare_model(_processed(spark, tables_dir), _lake(spark, tables_dir).model("fare_model"))


def tip_classifier(spark, tables_dir):
    """Fit and evaluate a classifier of tipping; the fitted model is stored in the lake."""
    return models.tip_classifier(_processed(spark, tables_dir), _lake(spark, tables_dir).model("tip_classifier"))


def zone_demand_forecast(spark, tables_dir):
    """Next month's trips per pickup zone from a linear trend over recent months."""
    forecast = models.zone_demand_forecast(_processed(spark, tables_dir))
    names = readers.zone_role(_zones(spark, tables_dir), "pickup").select("PULocationID", "pickup_zone")
    return forecast.join(names, "PULocationID", "left").orderBy("PULocationID")


def zone_demand_clusters(spark, tables_dir):
    """Pickup zones grouped by the shape of their hour-of-day demand."""
    clusters = models.zone_demand_clusters(_processed(spark, tables_dir))
    names = readers.zone_role(_zones(spark, tables_dir), "pickup").select("PULocationID", "pickup_zone")
    return clusters.join(names, "PULocationID", "left").orderBy("cluster", "PULocationID")


# Streaming jobs: the input folder's trip and log tables are consumed as file streams.

def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream a table from; a table is one file or a folder of files."""
    path = readers.table_path(tables_dir, name)
    return (path, "*.parquet") if files.is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def stream_clean_trips(spark, tables_dir):
    """Clean arriving trip files continuously into the stream's processed layer."""
    lk = _lake(spark, tables_dir)
    with _lock(lk.root):
        return trip_streams.run_clean_trips_stream(
            spark, *_stream_source(spark, tables_dir, "trip_records"), _zones(spark, tables_dir), lk.stream("clean_trips"))


def stream_hourly_demand(spark, tables_dir):
    """Hourly trips and revenue per platform over the trip stream, late rows set aside."""
    lk = _lake(spark, tables_dir)
    with _lock(lk.root):
        stream_clean_trips(spark, tables_dir)
        return trip_streams.run_hourly_demand_stream(spark, lk.stream("clean_trips"), lk.stream("hourly_demand"))


def stream_top_zones_by_month(spark, tables_dir):
    """The monthly top-ten pickup zones kept current over the trip stream."""
    lk = _lake(spark, tables_dir)
    with _lock(lk.root):
        stream_clean_trips(spark, tables_dir)
        return trip_streams.run_top_zones_stream(spark, lk.stream("clean_trips"), lk.stream("top_zones"))


def stream_ingest_monitor(spark, tables_dir):
    """Running attempts and megabytes per month and status over arriving log records."""
    lk = _lake(spark, tables_dir)
    with _lock(lk.root):
        return ingest_monitor.run_ingest_monitor(spark, *_stream_source(spark, tables_dir, "ingest_log"),
                                                 lk.stream("ingest_monitor"))
