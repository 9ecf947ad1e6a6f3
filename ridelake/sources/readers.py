"""Readers that turn stored tables into typed DataFrames.

Every reader selects columns by name and casts them to a declared schema, so
files written with drifting column types still read as one table and only the
needed columns reach the scan (column pruning, predicate pushdown).
"""

from __future__ import annotations

import logging
import os
import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.expressions import null_if_token, parse_local_timestamp
from ridelake.sources import files
from ridelake.sources.schemas import (
    INGEST_LOG_SCHEMA,
    RAW_TRIP_SCHEMA,
    TYPED_INGEST_LOG_SCHEMA,
)

log = logging.getLogger(__name__)

# Largest zone catalogue that is broadcast to every task; the row count is
# checked when the catalogue is loaded, so the broadcast side is bounded.
MAX_BROADCAST_ZONE_ROWS = 1_000_000


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table stored as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their declared types.

    Absent columns become NULL. A floating value cast to an integer type turns
    NaN into NULL first, since a NaN id means "missing".
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        if (isinstance(present[field.name], (T.DoubleType, T.FloatType))
                and isinstance(field.dataType, (T.LongType, T.IntegerType))):
            src = F.when(~F.isnan(src), src)
        cols.append(src.cast(field.dataType).alias(field.name)
                    if present[field.name] != field.dataType else src.alias(field.name))
    return df.select(*cols)


def _alike(spark: SparkSession, paths: list[str], root: str) -> list[DataFrame]:
    """The files as one DataFrame for each run of neighbouring files whose column types agree.

    Spark compares the file footers in parallel. Where two types conflict, each half of the files is
    tried alone, so the number of tries follows the number of changes, not of files.
    """
    whole = paths == [root]
    try:
        reader = spark.read if whole else spark.read.option("basePath", root)
        return [reader.option("mergeSchema", True).parquet(*paths)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    paths = sorted(files.data_files(spark, root) if whole else paths)
    half = len(paths) // 2
    return _alike(spark, paths[:half], root) + _alike(spark, paths[half:], root)


#: The period in a path: a file ``..._2024-01.parquet``, or part files in a folder whose name ends so.
PERIOD_IN_PATH = r"([0-9]{4})-([0-9]{2})[^0-9/]*(?:/part-[^/]*)?$"


def with_period(df: DataFrame) -> DataFrame:
    """The rows with year and month; where a file has no such columns, its name (``..._2024-01.parquet``) tells them.

    Each name is read once, not once for each row: rows find their period by the last two parts of their file's path.
    """
    missing = [(i, c) for i, c in enumerate(["year", "month"], 1) if c not in df.columns]
    if not missing:
        return df
    names = {"/".join(path.split("/")[-2:]) for path in df.inputFiles()}
    found = [(name, re.search(PERIOD_IN_PATH, name)) for name in sorted(names)]
    periods = df.sparkSession.createDataFrame(
        [(name, *(m and int(m[i]) for i, _ in missing)) for name, m in found],
        ", ".join(["_file STRING", *(f"{c} INT" for _, c in missing)]))
    return (df.withColumn("_file", F.substring_index("_metadata.file_path", "/", -2))
            .join(F.broadcast(periods), "_file", "left").drop("_file"))


def scan_trips(spark: SparkSession, path: str, only: list[str] | None = None) -> DataFrame:
    """Raw trips as the eight read columns plus period, typed to the declared schema.

    ``path`` is a file or a folder, whose files may differ in their column types;
    ``only`` names some of the folder's files to read.
    """
    return unify_trip_schemas(*[with_period(part) for part in _alike(spark, only or [path], path)])


def scan_raw_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One period of raw trips; the period filter is pushed to the Parquet scan."""
    return scan_trips(spark, path).where((F.col("year") == year) & (F.col("month") == month))


def unify_trip_schemas(*frames: DataFrame) -> DataFrame:
    """Cast each source to the declared trip schema, then append them by name.

    Casting before the union (rather than merging file schemas) makes int32,
    int64 and floating ids read as one BIGINT column; missing columns are NULL.
    """
    typed = [cast_to_schema(df, RAW_TRIP_SCHEMA) for df in frames]
    out = typed[0]
    for df in typed[1:]:
        out = out.unionByName(df)
    return out


def table_profile(df: DataFrame) -> DataFrame:
    """Each column with its lower-case SQL type and the table's row count.

    One aggregate row is fanned out into one row per column with ``inline``,
    so the count is computed once and no join is needed.
    """
    entries = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"),
                        F.lit(dtype).alias("data_type"), F.col("row_count").alias("row_count"))
               for i, (name, dtype) in enumerate(df.dtypes)]
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.inline(F.array(*entries)))
            .orderBy("position")
            .select("column_name", "data_type", "row_count"))


def _zones_source(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        return spark.read.option("header", True).csv(path)
    return spark.read.parquet(path)


def load_zones(spark: SparkSession, source: str | DataFrame,
               max_broadcast_rows: int = MAX_BROADCAST_ZONE_ROWS) -> DataFrame:
    """Load and validate the zone catalogue.

    Only LocationID, Borough and Zone are read (by header name for CSV). Cells
    exactly '', 'N/A' or 'NA' become NULL; other text is kept as stored.
    Identical repeated rows count once; two different rows for one LocationID
    raise ``ValueError``. The result is hinted for broadcast when its checked
    row count is at most ``max_broadcast_rows``.
    """
    raw = _zones_source(spark, source) if isinstance(source, str) else source
    zones = (raw.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        null_if_token(F.col("Borough").cast("string")).alias("Borough"),
        null_if_token(F.col("Zone").cast("string")).alias("Zone"))
        .dropDuplicates())
    stats = (zones.groupBy("LocationID").agg(F.count("*").alias("n"))
             .agg(F.count("*").alias("ids"),
                  F.coalesce(F.sum((F.col("n") > 1).cast("long")), F.lit(0)).alias("conflicts"),
                  F.sum("n").alias("rows"))
             .first())
    if stats["conflicts"]:
        bad = [r["LocationID"] for r in zones.groupBy("LocationID").count()
               .where("count > 1").orderBy("LocationID").limit(5).collect()]
        raise ValueError(
            f"zone catalogue has {stats['conflicts']} LocationID(s) with conflicting rows, e.g. {bad}")
    if (stats["rows"] or 0) <= max_broadcast_rows:
        return F.broadcast(zones)
    return zones


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The catalogue renamed for the pickup or drop-off side of a trip."""
    key = {"pickup": "PULocationID", "dropoff": "DOLocationID"}[role]
    return zones.select(F.col("LocationID").alias(key),
                        F.col("Zone").alias(f"{role}_zone"),
                        F.col("Borough").alias(f"{role}_borough"))


def _json_layout(spark: SparkSession, path: str) -> str:
    head = files.peek(spark, path).lstrip()
    return "array" if head[:1] == b"[" else "lines"


def read_ingest_log(spark: SparkSession, path: str) -> DataFrame:
    """The load log as stored (``ingested_at`` still text).

    Accepts a Parquet table, one JSON array document, JSON Lines, or a folder
    of such files. A missing log gives an empty table with the log schema.
    """
    if not files.exists(spark, path):
        log.warning("load log %s not found; returning an empty log", path)
        return spark.createDataFrame([], INGEST_LOG_SCHEMA)
    if path.rstrip("/").endswith(".parquet") or files.glob(spark, path.rstrip("/") + "/*.parquet"):
        return cast_to_schema(spark.read.parquet(path), INGEST_LOG_SCHEMA)
    candidates = files.glob(spark, path.rstrip("/") + "/*.json") or [path]
    data_files = [p for p in candidates if not os.path.basename(p).startswith(("_", "."))]
    groups: dict[str, list[str]] = {"array": [], "lines": []}
    for p in data_files:
        groups[_json_layout(spark, p)].append(p)
    parts = []
    if groups["array"]:
        parts.append(spark.read.schema(INGEST_LOG_SCHEMA).option("multiLine", True).json(groups["array"]))
    if groups["lines"]:
        parts.append(spark.read.schema(INGEST_LOG_SCHEMA).json(groups["lines"]))
    if not parts:
        return spark.createDataFrame([], INGEST_LOG_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*INGEST_LOG_SCHEMA.fieldNames())


def parse_json_logs(logs: DataFrame) -> DataFrame:
    """Load logs held as text (path, body): path and ``entries``, the objects of the log's JSON array.

    A body that isn't one complete, valid JSON array has NULL entries, whatever of it is intact. Keys that
    the log doesn't have are ignored, absent ones are NULL.
    """
    # Parsers stop at the end of the array. Put into a larger value, text after it is an error: in an object
    # unless it is another member, in an array unless it is another element.
    valid = (F.expr("try_parse_json(concat('{\"log\":', body, '}')) IS NOT NULL")
             & F.expr("try_parse_json(concat('[', body, ']')) IS NOT NULL") & F.ltrim(F.translate("body", "\t\r\n", "   ")).startswith("["))
    return logs.select("path", F.when(valid, F.from_json("body", T.ArrayType(INGEST_LOG_SCHEMA))).alias("entries"))


def typed_ingest_log(log_df: DataFrame) -> DataFrame:
    """The log with ``ingested_at`` parsed from mixed-precision ISO-8601 text."""
    return log_df.select(
        *[F.col(c) for c in INGEST_LOG_SCHEMA.fieldNames()[:-1]],
        parse_local_timestamp("ingested_at").alias("ingested_at"))


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# Reference SQL (DuckDB) for the readers, over the input tables.
_TRIP_COLUMNS_SQL = """hvfhs_license_num, CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(PULocationID AS BIGINT) AS PULocationID,
       TRY_CAST(DOLocationID AS BIGINT) AS DOLocationID,
       trip_miles, base_passenger_fare"""

SCAN_RAW_MONTH_SQL = f"""
SELECT {_TRIP_COLUMNS_SQL}, tips, shared_request_flag, year, month
FROM trip_records WHERE year = 2024 AND month = 1
"""

UNIFY_TRIP_SCHEMAS_SQL = f"""
SELECT {_TRIP_COLUMNS_SQL}, tips, shared_request_flag, year, month FROM trip_records
UNION ALL
SELECT {_TRIP_COLUMNS_SQL}, CAST(NULL AS DOUBLE) AS tips, shared_request_flag, year, month FROM early_trip_records
"""

__all__ = [
    "MAX_BROADCAST_ZONE_ROWS", "table_path", "read_table", "cast_to_schema", "scan_trips",
    "scan_raw_month", "unify_trip_schemas", "with_period", "table_profile", "load_zones", "zone_role",
    "read_ingest_log", "typed_ingest_log", "empty", "TYPED_INGEST_LOG_SCHEMA",
]
