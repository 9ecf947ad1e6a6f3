"""What the jobs of this package need from the Spark session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share: the one in spark.checkpoint.dir.

    Only a session without one, such as a local test, gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stage_folder(spark: SparkSession) -> str:
    """A new path in the shared folder for the results of one run."""
    return f"{shared_folder(spark)}/stages-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from the shared checkpoint folder, so that a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def buckets_for(df: DataFrame, per_partition: int = 4) -> int:
    """A number of hash buckets that grows with the input: a few for each partition in which it is read."""
    spark: SparkSession = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), per_partition * df.rdd.getNumPartitions())
