"""File-system helpers over Hadoop's FileSystem API.

They work on any URI Spark can write to (local, HDFS, object stores) and only
touch metadata: listings, completion markers and directory removal.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.schemas import LAKE_OBJECT_SCHEMA


#: Streams otherwise leave out files a week older than the newest one they have seen.
ANY_AGE = "36500d"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (a completion marker), replacing an existing one."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, fully qualified."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [str(s.getPath().toString()) for s in found] if found is not None else []


def times(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Paths matching a glob pattern with their modification times in ms."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [(str(s.getPath().toString()), int(s.getModificationTime())) for s in found] if found is not None else []


def qualify(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def list_objects(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Every file under ``root`` as (path relative to root, size_bytes, modified_at).

    ``folders``, full paths below ``root``, limit the listing to what lies in them; missing ones are empty.

    Hidden names (``_SUCCESS`` markers, ``_temporary`` leftovers) are listed too,
    unlike Spark's data-file index, because the lake jobs reason about them.
    """
    base = qualify(spark, root).rstrip("/") + "/"
    rows = []
    for folder in [root] if folders is None else folders:
        fs, p = _fs(spark, folder)
        it = fs.listFiles(p, True) if fs.exists(p) else None
        while it is not None and it.hasNext():
            st = it.next()
            stamp = datetime.fromtimestamp(st.getModificationTime() / 1000, tz=timezone.utc)
            rows.append((str(st.getPath().toString()).removeprefix(base), int(st.getLen()), stamp.replace(tzinfo=None)))
    return spark.createDataFrame(rows, LAKE_OBJECT_SCHEMA)


def peek(spark: SparkSession, path: str, n: int = 64) -> bytes:
    """First bytes of a file, to tell file layouts apart without reading it whole."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        buf = bytearray()
        while len(buf) < n:
            b = stream.read()
            if b < 0:
                break
            buf.append(b)
        return bytes(buf)
    finally:
        stream.close()


def total_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def stamp(spark: SparkSession, folder: str) -> int:
    """The storage clock, in ms: creates and removes a scratch file under ``folder`` and reads its time."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/_clock-{uuid.uuid4().hex}")
    fs.create(p, True).close()
    try:
        return int(fs.getFileStatus(p).getModificationTime())
    finally:
        fs.delete(p, False)


def newest_data_file(spark: SparkSession, folder: str, suffix: str = ".parquet") -> int:
    """Modification time (ms) of the newest ``suffix`` file directly in ``folder``; -1 if none."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return -1
    newest = -1
    for st in fs.listStatus(p):
        if st.isFile() and str(st.getPath().getName()).endswith(suffix):
            newest = max(newest, int(st.getModificationTime()))
    return newest


def newest_match(spark: SparkSession, pattern: str) -> int:
    """Modification time (ms) of the newest path matching a glob pattern; -1 if none."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return max((int(st.getModificationTime()) for st in found), default=-1) if found is not None else -1


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a glob pattern."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """The Parquet files anywhere under a folder, as Spark lists them."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(folder).select("path").collect())
    return [r["path"] for r in found]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of path, size and modification time of every file under ``paths``; changes when the data does.

    Spark lists the files, in parallel when there are many, and reads none of them.
    """
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"),
                  F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("files"))
             .first())
    return f"{found['n']}:{found['size']}:{found['files']}"
