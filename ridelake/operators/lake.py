"""Reports over a listing of the lake's objects (path, size_bytes, modified_at).

A listing can come from ``sources.files.list_objects`` (a live lake) or from a
stored snapshot. Object keys are parsed with column expressions, so listings of
any size are processed as ordinary distributed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.expressions import megabytes, period_folder

_KEY = r"^(raw|processed)/year=([0-9]+)/month=([0-9]+)/(.*)$"


def parse_keys(listing: DataFrame) -> DataFrame:
    """Keys that hold ``layer/year=Y/month=M/...``, split into their parts.

    ``month=01`` and ``month=1`` both give month 1. ``rest`` is the part of
    the key below the period folder.
    """
    path = F.col("path")
    return (listing
            .where(path.rlike(_KEY))
            .select(
                path,
                *[c for c in ("size_bytes", "modified_at") if c in listing.columns],
                F.regexp_extract(path, _KEY, 1).alias("layer"),
                F.regexp_extract(path, _KEY, 2).try_cast("int").alias("year"),
                F.regexp_extract(path, _KEY, 3).try_cast("int").alias("month"),
                F.regexp_extract(path, _KEY, 4).alias("rest"),
                F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name")))


def _is_raw_file() -> Column:
    return (F.col("layer") == "raw") & F.col("path").endswith(".parquet")


def _is_processed_file() -> Column:
    return ((F.col("layer") == "processed") & F.col("path").endswith(".parquet")
            & ~F.col("rest").rlike(r"(^|/)_temporary(/|$)"))


def _is_marker() -> Column:
    return (F.col("layer") == "processed") & F.col("file_name").startswith("_SUCCESS")


def period_paths(listing: DataFrame) -> DataFrame:
    """Each raw or processed object with its layer, period, file name and canonical folder."""
    return parse_keys(listing).where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "path", "layer", "year", "month", "file_name",
        period_folder(F.col("layer")).alias("period_dir"))


def raw_periods(listing: DataFrame) -> DataFrame:
    """Distinct periods that have a raw Parquet file."""
    return parse_keys(listing).where(_is_raw_file()).select("year", "month").distinct()


def done_periods(listing: DataFrame) -> DataFrame:
    """Distinct periods whose processed folder holds a completion marker."""
    return parse_keys(listing).where(_is_marker()).select("year", "month").distinct()


def pending_periods(listing: DataFrame, force: bool = False) -> DataFrame:
    """Raw periods without a completed processed output (every raw period with ``force``)."""
    raw = raw_periods(listing)
    if force:
        return raw.orderBy("year", "month")
    return raw.join(done_periods(listing), ["year", "month"], "left_anti").orderBy("year", "month")


def stopped_periods(listing: DataFrame) -> DataFrame:
    """Periods with processed data files but no completion marker, with their stale files' size."""
    data = (parse_keys(listing).where(_is_processed_file())
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("stale_files"),
                 megabytes(F.sum("size_bytes")).alias("stale_mb")))
    return data.join(done_periods(listing), ["year", "month"], "left_anti").orderBy("year", "month")


def stale_periods(listing: DataFrame) -> DataFrame:
    """Completed periods whose latest raw file is newer than their latest completion marker."""
    latest = lambda of: F.max(F.when(of, F.col("modified_at")))
    return (parse_keys(listing).groupBy("year", "month")
            .agg(latest(_is_raw_file()).alias("raw_modified_at"), latest(_is_marker()).alias("processed_at"))
            .where("raw_modified_at > processed_at"))


def removable_objects(listing: DataFrame) -> DataFrame:
    """Objects that lake readers must not use, with the reason; nothing is deleted.

    ``leftover``: below a folder ``_temporary``, left by a stopped write. ``superseded``: an older file of a
    mart, which has one current file, the latest (of equally old ones the last by name).
    """
    leftover = F.array_contains(F.split("path", "/"), "_temporary")
    mart = F.regexp_extract("path", r"^output/([^/]+)/[^/]+\.parquet$", 1)
    marked = listing.select("path", "size_bytes", "modified_at", leftover.alias("leftover"), mart.alias("mart"))
    current = (marked.where("mart != '' AND NOT leftover").groupBy("mart")
               .agg(F.max(F.struct("modified_at", "path"))["path"].alias("current")))
    reason = F.when(F.col("leftover"), "leftover").when(F.col("path") != F.col("current"), "superseded")
    return (marked.join(current, "mart", "left").select("path", reason.alias("reason"), "size_bytes")
            .where("reason IS NOT NULL").orderBy("path"))


def expected_periods(spark, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Every month from ``first`` to ``last`` inclusive, generated by Spark."""
    lo, hi = first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1
    idx = F.col("id")
    return spark.range(lo, hi + 1).select(
        F.floor(idx / 12).cast("int").alias("year"), (F.pmod(idx, F.lit(12)) + 1).cast("int").alias("month"))


def lake_inventory(listing: DataFrame, first: tuple[int, int] = (2021, 1),
                   last: tuple[int, int] = (2026, 3)) -> DataFrame:
    """Files, size and completeness per layer and expected period, gaps shown with 0 files."""
    spark = listing.sparkSession
    parsed = parse_keys(listing)
    per_layer = (parsed.where(_is_raw_file() | _is_processed_file() | _is_marker())
                 .groupBy("layer", "year", "month")
                 .agg(F.count_if(_is_raw_file() | _is_processed_file()).alias("files"),
                      F.sum(F.when(_is_raw_file() | _is_processed_file(), F.col("size_bytes")))
                      .alias("bytes"),
                      F.max(_is_marker()).alias("marker")))
    grid = expected_periods(spark, first, last).select(
        F.explode(F.array(F.lit("raw"), F.lit("processed"))).alias("layer"), "year", "month")
    files = F.coalesce(F.col("files"), F.lit(0))
    return (grid.join(per_layer, ["layer", "year", "month"], "left")
            .select("layer", "year", "month", files.alias("files"),
                    megabytes(F.coalesce(F.col("bytes"), F.lit(0))).alias("size_mb"),
                    F.when(F.col("layer") == "raw", files > 0)
                    .otherwise(F.coalesce(F.col("marker"), F.lit(False))).alias("complete"))
            .orderBy("layer", "year", "month"))


def ingest_lake_reconcile(ingest_log: DataFrame, listing: DataFrame) -> DataFrame:
    """Periods where the log and the raw layer disagree about a successful load."""
    logged = ingest_log.groupBy("year", "month").agg(
        F.max(F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("logged_success"))
    present = raw_periods(listing).withColumn("raw_present", F.lit(True))
    both = logged.join(present, ["year", "month"], "full_outer")
    return (both.select("year", "month",
                        F.coalesce(F.col("logged_success"), F.lit(False)).alias("logged_success"),
                        F.coalesce(F.col("raw_present"), F.lit(False)).alias("raw_present"))
            .where(F.col("logged_success") != F.col("raw_present"))
            .orderBy("year", "month"))


def valid_periods(df: DataFrame, first_year: int = 2021, last_year: int = 2026,
                  as_of: tuple[int, int] = (2027, 1)) -> DataFrame:
    """Rows whose (year, month) is a real, loadable month no later than ``as_of``."""
    y, m = F.col("year"), F.col("month")
    return df.where(y.between(first_year, last_year) & m.between(1, 12)
                    & (y * 12 + m <= as_of[0] * 12 + as_of[1]))


def is_valid_period(year: int, month: int, first_year: int = 2021, last_year: int = 2026,
                    as_of: tuple[int, int] | None = None) -> bool:
    """The same rule for one requested period (used before a run writes anything)."""
    from datetime import datetime, timezone

    if as_of is None:
        now = datetime.now(timezone.utc)
        as_of = (now.year, now.month)
    return (first_year <= year <= last_year and 1 <= month <= 12
            and year * 12 + month <= as_of[0] * 12 + as_of[1])


# Reference SQL (DuckDB) over lake_objects and ingest_log.
_PARSED_SQL = r"""
SELECT path, size_bytes,
       regexp_extract(path, '^(raw|processed)/year=([0-9]+)/month=([0-9]+)/(.*)$', 1) AS layer,
       CAST(regexp_extract(path, '^(raw|processed)/year=([0-9]+)/month=([0-9]+)/(.*)$', 2) AS INTEGER) AS year,
       CAST(regexp_extract(path, '^(raw|processed)/year=([0-9]+)/month=([0-9]+)/(.*)$', 3) AS INTEGER) AS month,
       regexp_extract(path, '^(raw|processed)/year=([0-9]+)/month=([0-9]+)/(.*)$', 4) AS rest,
       regexp_extract(path, '([^/]*)$', 1) AS file_name
FROM lake_objects
WHERE regexp_matches(path, '^(raw|processed)/year=([0-9]+)/month=([0-9]+)/(.*)$')
"""

PERIOD_PATHS_SQL = f"""
SELECT path, layer, year, month, file_name,
       layer || '/year=' || CAST(year AS VARCHAR) || '/month=' || lpad(CAST(month AS VARCHAR), 2, '0') || '/' AS period_dir
FROM ({_PARSED_SQL})
"""

RAW_PERIODS_SQL = f"""
SELECT DISTINCT year, month FROM ({_PARSED_SQL}) WHERE layer = 'raw' AND path LIKE '%.parquet'
"""

_DONE_PERIODS_SQL = f"""
SELECT DISTINCT year, month FROM ({_PARSED_SQL}) WHERE layer = 'processed' AND starts_with(file_name, '_SUCCESS')
"""

PENDING_PERIODS_SQL = f"""
SELECT r.year, r.month FROM ({RAW_PERIODS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({_DONE_PERIODS_SQL}) d WHERE d.year = r.year AND d.month = r.month)
ORDER BY 1, 2
"""

STOPPED_PERIODS_SQL = f"""
SELECT year, month, count(*) AS stale_files, sum(size_bytes) / 1048576.0 AS stale_mb
FROM ({_PARSED_SQL}) p
WHERE layer = 'processed' AND path LIKE '%.parquet' AND NOT regexp_matches(rest, '(^|/)_temporary(/|$)')
  AND NOT EXISTS (SELECT 1 FROM ({_DONE_PERIODS_SQL}) d WHERE d.year = p.year AND d.month = p.month)
GROUP BY year, month
"""

LAKE_INVENTORY_SQL = f"""
WITH grid AS (
  SELECT l.layer, CAST(floor(i / 12) AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month
  FROM range(2021 * 12, 2026 * 12 + 3) t(i), (VALUES ('raw'), ('processed')) l(layer)),
p AS ({_PARSED_SQL}),
agg AS (
  SELECT layer, year, month,
    count(*) FILTER (WHERE (layer = 'raw' AND path LIKE '%.parquet') OR
        (layer = 'processed' AND path LIKE '%.parquet' AND NOT regexp_matches(rest, '(^|/)_temporary(/|$)'))) AS files,
    sum(size_bytes) FILTER (WHERE (layer = 'raw' AND path LIKE '%.parquet') OR
        (layer = 'processed' AND path LIKE '%.parquet' AND NOT regexp_matches(rest, '(^|/)_temporary(/|$)'))) AS bytes,
    bool_or(layer = 'processed' AND starts_with(file_name, '_SUCCESS')) AS marker
  FROM p GROUP BY layer, year, month)
SELECT g.layer, g.year, g.month, coalesce(a.files, 0) AS files,
       coalesce(a.bytes, 0) / 1048576.0 AS size_mb,
       CASE WHEN g.layer = 'raw' THEN coalesce(a.files, 0) > 0 ELSE coalesce(a.marker, false) END AS complete
FROM grid g LEFT JOIN agg a ON a.layer = g.layer AND a.year = g.year AND a.month = g.month
"""

INGEST_LAKE_RECONCILE_SQL = f"""
WITH logged AS (
  SELECT year, month, bool_or(coalesce(status = 'SUCCESS', false)) AS logged_success
  FROM ingest_log GROUP BY year, month),
present AS (SELECT year, month, true AS raw_present FROM ({RAW_PERIODS_SQL}))
SELECT coalesce(l.year, p.year) AS year, coalesce(l.month, p.month) AS month,
       coalesce(l.logged_success, false) AS logged_success, coalesce(p.raw_present, false) AS raw_present
FROM logged l FULL OUTER JOIN present p ON l.year = p.year AND l.month = p.month
WHERE coalesce(l.logged_success, false) <> coalesce(p.raw_present, false)
"""

VALID_PERIODS_SQL = """
SELECT * FROM ingest_log
WHERE year BETWEEN 2021 AND 2026 AND month BETWEEN 1 AND 12 AND year * 12 + month <= 2027 * 12 + 1
"""

REMOVABLE_OBJECTS_SQL = """
WITH marked AS (
  SELECT path, size_bytes, list_contains(string_split(path, '/'), '_temporary') AS leftover,
         row_number() OVER (PARTITION BY split_part(path, '/', 2), regexp_matches(path, '^output/[^/]+/[^/]+[.]parquet$')
                            ORDER BY modified_at DESC, path DESC) AS age,
         regexp_matches(path, '^output/[^/]+/[^/]+[.]parquet$') AS mart
  FROM lake_objects)
SELECT path, CASE WHEN leftover THEN 'leftover' ELSE 'superseded' END AS reason, size_bytes
FROM marked WHERE leftover OR (mart AND age > 1)
"""
