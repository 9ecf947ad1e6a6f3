"""Keeps the processed layer in step with its sources.

With each processed month the lake stores a digest of the raw rows and the zone catalogue it was built
from. A report first compares the source files with those seen last; only when they differ are the
months' digests taken again, and only months whose digest changed are processed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.pipeline import clean_and_write
from ridelake.sources import files
from ridelake.sources.layers import Lake, done_periods

STATE_SCHEMA = "files STRING, year INT, month INT, digest STRING"

Digests = dict[tuple[int, int], str]


def _rows_digest(df: DataFrame):
    """An order-free digest of a table's rows, as an aggregate."""
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")))


def catalogue_digest(zones: DataFrame) -> str:
    """Changes with the zone catalogue."""
    return zones.agg(_rows_digest(zones).alias("d")).first()["d"]


def month_digests(raw: DataFrame, zones: DataFrame) -> Digests:
    """A digest per month of raw trips, which begins with their number and also changes with the zone catalogue."""
    catalogue = catalogue_digest(zones)
    rows = raw.groupBy("year", "month").agg(_rows_digest(raw).alias("d")).collect()
    return {(r["year"], r["month"]): f"{r['d']}/{catalogue}" for r in rows}


def read_state(spark: SparkSession, lake: Lake) -> tuple[str | None, Digests]:
    """The source files seen last and the digest each month was processed with."""
    path = f"{lake.root}/metadata/processed_sources"
    if not files.any_match(spark, f"{path}/*.parquet"):
        return None, {}
    rows = spark.read.schema(STATE_SCHEMA).parquet(path).collect()
    return (rows[0]["files"] if rows else None), {(r["year"], r["month"]): r["digest"] for r in rows}


def write_state(spark: SparkSession, lake: Lake, seen: str, digests: Digests) -> None:
    rows = [(seen, y, m, d) for (y, m), d in sorted(digests.items())]
    (spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{lake.root}/metadata/processed_sources"))


def changed_months(spark: SparkSession, lake: Lake, digests: Digests) -> set[tuple[int, int]]:
    """Months whose digest is not the one they were processed with."""
    _, known = read_state(spark, lake)
    return {p for p, digest in digests.items() if known.get(p) != digest}


def record(spark: SparkSession, lake: Lake, digests: Digests, months: list[tuple[int, int]]) -> None:
    """Note these months as processed from the rows with these digests; the next report looks at the files again."""
    _, known = read_state(spark, lake)
    write_state(spark, lake, "", known | {p: digests[p] for p in months if p in digests})


@contextmanager
def rewriting(spark: SparkSession, lake: Lake) -> Iterator[None]:
    """Forget what the months were processed from while their files are rewritten.

    If the work stops part-way, the next report cleans them from the source again, so no trip is lost or shown twice.
    """
    seen, digests = read_state(spark, lake)
    write_state(spark, lake, "", {p: "" for p in digests})
    yield
    write_state(spark, lake, seen or "", digests)


def is_current(spark: SparkSession, lake: Lake, sources: list[str]) -> bool:
    """Whether every source month is processed and no source file changed since."""
    seen, digests = read_state(spark, lake)
    return (seen is not None and seen == files.fingerprint(spark, sources)
            and set(digests) <= done_periods(spark, lake.processed))


def bring_up_to_date(spark: SparkSession, raw: DataFrame, zones: Callable[[], DataFrame], lake: Lake,
                     sources: list[str], force: bool = False,
                     periods: list[tuple[int, int]] | None = None) -> list[tuple[int, int]]:
    """Process the months that are new or whose source changed; returns them.

    ``sources`` are the paths that ``raw`` and ``zones`` are read from. ``force`` processes all months
    again; ``periods`` limits the work to some. Months that are up to date keep their files. Months that
    left the source are emptied.
    """
    seen, known = read_state(spark, lake)
    now = files.fingerprint(spark, sources)
    done = done_periods(spark, lake.processed)
    if not force and seen == now and set(known) <= done:
        return []
    catalogue = zones()
    digests = month_digests(raw, catalogue)
    stale = [p for p in sorted(digests) if (force or p not in done or known.get(p) != digests[p])
             and (periods is None or p in periods)]
    gone = [] if periods is not None else sorted(set(known) - set(digests))
    if stale or gone:
        counts = {p: int(d.split(":")[0]) for p, d in digests.items()}
        clean_and_write(spark, raw, catalogue, lake.processed, stale + gone, counts=counts)
    kept = {p: d for p, d in digests.items() if p in stale or known.get(p) == d}
    whole = len(kept) == len(digests)
    if periods is not None:  # months that left the source are still to be emptied
        missing = {p: d for p, d in known.items() if p not in digests}
        kept, whole = kept | missing, whole and not missing
    # Months left out for now make the next call look again.
    write_state(spark, lake, now if whole else "", kept)
    return stale
