"""Months as the unit of loading: filters and counts by (year, month)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_filter(periods) -> Column:
    """Rows of these months. Bounds on year and month alone let Spark skip the folders of others."""
    years, months = sorted({y for y, _ in periods}), sorted({m for _, m in periods})
    keys = sorted({y * 100 + m for y, m in periods})
    return F.col("year").isin(years) & F.col("month").isin(months) & (F.col("year") * 100 + F.col("month")).isin(keys)


def period_counts(df: DataFrame) -> dict[tuple[int, int], int]:
    """Rows per period (one small aggregate; the result has one entry per month)."""
    return {(r["year"], r["month"]): r["n"]
            for r in df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
