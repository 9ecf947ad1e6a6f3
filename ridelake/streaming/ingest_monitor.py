"""Streaming monitor of load-log records: attempts and megabytes per month and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources import files
from ridelake.sources.readers import cast_to_schema
from ridelake.sources.schemas import INGEST_LOG_SCHEMA

RESULT_SCHEMA = "year INT, month INT, status STRING, attempts BIGINT, total_mb DOUBLE"


def ingest_counts(log_stream: DataFrame) -> DataFrame:
    """Running attempts and megabytes per (year, month, status); NULL status is a group."""
    return (log_stream.groupBy("year", "month", "status")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.coalesce(F.sum("file_size_mb"), F.lit(0.0)).alias("total_mb")))


def run_ingest_monitor(spark: SparkSession, source_dir: str, pattern: str, out_root: str,
                       fmt: str = "parquet") -> DataFrame:
    """Consume every log file available under ``source_dir`` and return the running counts.

    The aggregate's state (one entry per month and status) and the source
    offsets live in the checkpoint, so a restart counts no record twice; the
    result table is rewritten whole on each micro-batch.
    """
    reader = spark.readStream.option("pathGlobFilter", pattern).option("maxFileAge", files.ANY_AGE)
    if fmt == "parquet":
        schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
        stream = reader.schema(schema).parquet(source_dir)
    else:
        stream = reader.schema(INGEST_LOG_SCHEMA).json(source_dir)
    counts = ingest_counts(cast_to_schema(stream, INGEST_LOG_SCHEMA))
    result = f"{out_root}/counts"

    def write(batch: DataFrame, _id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{out_root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not files.any_match(spark, f"{result}/*.parquet"):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(result).orderBy("year", "month", "status")


# Reference SQL (DuckDB) of the monitor's final state, over ingest_log.
STREAM_INGEST_MONITOR_SQL = """
SELECT year, month, status, count(*) AS attempts, coalesce(sum(file_size_mb), 0) AS total_mb
FROM ingest_log GROUP BY ALL
"""
