"""Reports over the load log: headline figures, history, sizes, outcomes and retries.

Per-period reports are plain aggregations (partial + final), so a month that
was retried very often is combined map-side like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.expressions import format_fixed, gigabytes, period_label


def _one():
    return F.lit(1)


def _success():
    return F.coalesce(F.col("status") == "SUCCESS", F.lit(False))


def _error():
    return F.coalesce(F.col("status") == "ERROR", F.lit(False))



def ingest_kpis(ingest_log: DataFrame) -> DataFrame:
    """Attempts, successes, errors (exact spellings) and gigabytes loaded, in one row."""
    return ingest_log.agg(
        F.count(_one()).alias("files"), F.count_if(_success()).alias("succeeded"),
        F.count_if(_error()).alias("failed"),
        gigabytes(F.coalesce(F.sum("file_size_mb"), F.lit(0.0))).alias("gb"))


def ingest_history(typed_log: DataFrame) -> DataFrame:
    """The log as a display table with Spanish headers, newest attempt first."""
    return (typed_log.select(
        F.col("filename").alias("Archivo"), F.col("year").alias("Ano"), F.col("month").alias("Mes"),
        format_fixed("file_size_mb", 1, " MB").alias("Tamano"),
        format_fixed("duration_s", 1, " s").alias("Duracion"),
        F.col("status").alias("Estado"), F.col("ingested_at").alias("Fecha"))
        .orderBy(F.desc_nulls_last("Fecha")))


def ingest_size_by_period(ingest_log: DataFrame) -> DataFrame:
    """Megabytes per ``YYYY-MM`` label and status (the stacked bar heights)."""
    return (ingest_log.groupBy(period_label().alias("label"), "status")
            .agg(F.coalesce(F.sum("file_size_mb"), F.lit(0.0)).alias("file_size_mb"))
            .orderBy("label", "status"))


def ingest_latest_status(typed_log: DataFrame) -> DataFrame:
    """Each period's attempts, latest attempt time and the status at that time.

    Rows sharing the latest time resolve to SUCCESS if one has it, else to
    the smallest non-NULL status. Two aggregations, no window: the first
    collapses rows per (period, time), the second keeps the latest time.
    """
    per_time = typed_log.groupBy("year", "month", "ingested_at").agg(
        F.count(_one()).alias("n"), F.max(_success()).alias("has_success"), F.min("status").alias("min_status"))
    status_at = F.when(F.col("has_success"), F.lit("SUCCESS")).otherwise(F.col("min_status"))
    return (per_time.groupBy("year", "month").agg(
        F.sum("n").alias("attempts"), F.max("ingested_at").alias("latest_at"),
        F.max_by(status_at, F.col("ingested_at")).alias("latest_status"))
        .orderBy("year", "month"))


def ingest_retry_summary(typed_log: DataFrame) -> DataFrame:
    """Attempts, successes, errors, first success time and megabytes per period."""
    return (typed_log.groupBy("year", "month").agg(
        F.count(_one()).alias("attempts"), F.count_if(_success()).alias("successes"),
        F.count_if(_error()).alias("errors"),
        F.min(F.when(_success(), F.col("ingested_at"))).alias("first_success_at"),
        F.coalesce(F.sum("file_size_mb"), F.lit(0.0)).alias("total_mb"))
        .orderBy("year", "month"))


def ingest_duration_stats(ingest_log: DataFrame) -> DataFrame:
    """Attempts, durations and throughput (MB/s over rows with both values) per status."""
    both = F.col("file_size_mb").isNotNull() & F.col("duration_s").isNotNull()
    secs = F.sum(F.when(both, F.col("duration_s")))
    return (ingest_log.groupBy("status").agg(
        F.count(_one()).alias("attempts"), F.avg("duration_s").alias("avg_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
        F.coalesce(F.sum("file_size_mb"), F.lit(0.0)).alias("total_mb"),
        F.when(secs != 0, F.try_divide(F.sum(F.when(both, F.col("file_size_mb"))), secs)).alias("mb_per_s"))
        .orderBy("status"))


# Reference SQL (DuckDB) over ingest_log.
_TS = "CAST(replace(ingested_at, 'T', ' ') AS TIMESTAMP)"

READ_INGEST_LOG_SQL = f"""
SELECT filename, year, month, file_size_mb, duration_s, status, {_TS} AS ingested_at FROM ingest_log
"""

INGEST_KPIS_SQL = """
SELECT count(*) AS files, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'ERROR') AS failed, coalesce(sum(file_size_mb), 0) / 1024.0 AS gb
FROM ingest_log
"""

INGEST_HISTORY_SQL = f"""
SELECT filename AS Archivo, year AS Ano, month AS Mes,
       printf('%.1f MB', file_size_mb) AS Tamano, printf('%.1f s', duration_s) AS Duracion,
       status AS Estado, {_TS} AS Fecha
FROM ingest_log ORDER BY Fecha DESC
"""

INGEST_SIZE_BY_PERIOD_SQL = """
SELECT printf('%d-%02d', year, month) AS label, status, coalesce(sum(file_size_mb), 0) AS file_size_mb
FROM ingest_log GROUP BY ALL
"""

INGEST_LATEST_STATUS_SQL = f"""
WITH t AS (SELECT year, month, status, {_TS} AS ts FROM ingest_log),
latest AS (SELECT year, month, count(*) AS attempts, max(ts) AS latest_at FROM t GROUP BY ALL)
SELECT l.year, l.month, l.attempts, l.latest_at,
       CASE WHEN bool_or(t.status = 'SUCCESS') THEN 'SUCCESS' ELSE min(t.status) END AS latest_status
FROM latest l JOIN t ON t.year = l.year AND t.month = l.month AND t.ts = l.latest_at
GROUP BY ALL
"""

INGEST_RETRY_SUMMARY_SQL = f"""
SELECT year, month, count(*) AS attempts, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       min({_TS}) FILTER (WHERE status = 'SUCCESS') AS first_success_at,
       coalesce(sum(file_size_mb), 0) AS total_mb
FROM ingest_log GROUP BY ALL
"""

INGEST_DURATION_STATS_SQL = """
SELECT status, count(*) AS attempts, avg(duration_s) AS avg_duration_s, max(duration_s) AS max_duration_s,
       coalesce(sum(file_size_mb), 0) AS total_mb,
       CASE WHEN sum(duration_s) FILTER (WHERE file_size_mb IS NOT NULL AND duration_s IS NOT NULL) = 0 THEN NULL
            ELSE sum(file_size_mb) FILTER (WHERE file_size_mb IS NOT NULL AND duration_s IS NOT NULL)
               / sum(duration_s) FILTER (WHERE file_size_mb IS NOT NULL AND duration_s IS NOT NULL) END AS mb_per_s
FROM ingest_log GROUP BY ALL
"""
