"""Scalar column expressions.

All helpers return ``pyspark.sql.Column`` objects built from Spark
built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "PLATFORM_BY_LICENCE",
    "SPANISH_MONTH_NAMES",
    "MISSING_TOKENS",
    "platform_name",
    "null_if_nan",
    "positive",
    "total_fare",
    "is_shared",
    "period_index",
    "period_start",
    "next_period_start",
    "period_label",
    "month_name",
    "null_if_token",
    "parse_local_timestamp",
    "format_fixed",
    "format_count",
    "format_money",
    "megabytes",
    "gigabytes",
    "monthly_file_name",
    "period_folder",
]

# Licence code of a high-volume platform -> display name; other codes are "Other".
PLATFORM_BY_LICENCE = {"HV0003": "Uber", "HV0005": "Lyft"}

# Month names as the dashboard shows them, January first.
SPANISH_MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# Cell values of the zone catalogue that mean "missing".
MISSING_TOKENS = ("", "N/A", "NA")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def platform_name(code: str | Column, default: str | None = "Other") -> Column:
    """Platform of a licence code; unknown codes, other spellings and NULL give ``default``."""
    code = _col(code)
    expr = None
    for licence, name in PLATFORM_BY_LICENCE.items():
        expr = (F.when(code == licence, F.lit(name)) if expr is None
                else expr.when(code == licence, F.lit(name)))
    return expr.otherwise(F.lit(default).cast("string"))


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL so both kinds of missing value compare equal; -0.0 becomes 0.0."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c + F.lit(0.0))


def positive(c: str | Column) -> Column:
    """True when the value is above 0. NULL and NaN fail (in Spark ``NaN > 0`` is true)."""
    c = _col(c)
    return (c > 0) & ~F.isnan(c)


def total_fare(fare: str | Column, tips: str | Column) -> Column:
    """Base fare plus tips, missing tips counting as 0; negative tips are kept."""
    tips = _col(tips)
    return _col(fare) + F.coalesce(F.nanvl(tips, F.lit(None).cast("double")), F.lit(0.0))


def is_shared(flag: str | Column) -> Column:
    """True only for a flag that is exactly ``Y``."""
    return F.coalesce(_col(flag) == F.lit("Y"), F.lit(False))


def period_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0, so consecutive months differ by one across year ends."""
    return _col(year) * 12 + _col(month) - 1


def period_start(year: str | Column = "year", month: str | Column = "month") -> Column:
    """First instant of a month as TIMESTAMP_NTZ (NULL for a month outside 1-12)."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_period_start(year: str | Column = "year", month: str | Column = "month") -> Column:
    """First instant of the month after (year, month)."""
    y, m = _col(year), _col(month)
    return F.try_make_timestamp_ntz(
        y + F.when(m == 12, 1).otherwise(0), F.when(m == 12, 1).otherwise(m + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def period_label(year: str | Column = "year", month: str | Column = "month") -> Column:
    """``YYYY-MM`` label with a zero-padded month."""
    return F.format_string("%d-%02d", _col(year), _col(month))


def month_name(month: str | Column, fallback: str = "number") -> Column:
    """Spanish month name; outside 1-12 the number as text (``number``) or empty (``empty``)."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in SPANISH_MONTH_NAMES])
    name = F.when(m.between(1, 12), F.element_at(names, m.cast("int")))
    other = m.cast("string") if fallback == "number" else F.lit("")
    return F.coalesce(name, other)


def null_if_token(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Exact missing-value tokens become NULL; other text is kept as stored."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def parse_local_timestamp(text: str | Column) -> Column:
    """ISO-8601 local time (``T`` or space, 0 to 9 fraction digits) as TIMESTAMP_NTZ; bad text is NULL."""
    return _col(text).try_cast("timestamp_ntz")


def format_fixed(x: str | Column, digits: int, suffix: str = "", prefix: str = "") -> Column:
    """Fixed decimals without thousands separators, rounding the exact binary value half to even."""
    body = F.regexp_replace(F.format_number(_col(x), digits), ",", "")
    return F.when(_col(x).isNotNull(), F.concat(F.lit(prefix), body, F.lit(suffix)))


def format_count(x: str | Column) -> Column:
    """Count with thousands separators, e.g. ``1,234``."""
    return F.format_number(_col(x), 0)


def format_money(x: str | Column, digits: int = 0) -> Column:
    """Dollar amount, with thousands separators for whole dollars (``$1,234``)."""
    body = F.format_number(_col(x), digits)
    if digits:
        body = F.regexp_replace(body, ",", "")
    return F.when(_col(x).isNotNull(), F.concat(F.lit("$"), body))


def megabytes(size_bytes: str | Column) -> Column:
    """Bytes as megabytes (divided by 1024 squared)."""
    return _col(size_bytes) / F.lit(1024.0 * 1024.0)


def gigabytes(size_mb: str | Column) -> Column:
    """Megabytes as gigabytes (divided by 1024)."""
    return _col(size_mb) / F.lit(1024.0)


def monthly_file_name(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Name of a period's source file, ``fhvhv_tripdata_YYYY-MM.parquet``."""
    return F.format_string("fhvhv_tripdata_%d-%02d.parquet", _col(year), _col(month))


def period_folder(layer: str | Column, year: str | Column = "year", month: str | Column = "month") -> Column:
    """Canonical folder of a period in a lake layer, ``layer/year=Y/month=MM/``."""
    layer = F.lit(layer) if isinstance(layer, str) and layer in ("raw", "processed") else _col(layer)
    return F.format_string("%s/year=%d/month=%02d/", layer, _col(year), _col(month))
