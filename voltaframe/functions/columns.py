"""Reusable ``Column -> Column`` helpers, all built from JVM-side functions."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(columns: Iterable[ColumnLike]) -> Column:
    """Sum of the columns with NULL taken as 0 (all NULL gives 0)."""
    cols = [F.coalesce(_col(c), F.lit(0)) for c in columns]
    if not cols:
        raise ValueError("safe_add needs at least one column")
    return reduce(lambda a, b: a + b, cols)


def safe_subtract(columns: Iterable[ColumnLike]) -> Column:
    """First column minus the others, NULL taken as 0."""
    if isinstance(columns, (str, Column)):
        raise TypeError("safe_subtract takes a list of columns")
    cols = [F.coalesce(_col(c), F.lit(0)) for c in columns]
    if not cols:
        raise ValueError("safe_subtract needs at least one column")
    return reduce(lambda a, b: a - b, cols)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(numerator), F.nullif(_col(denominator), F.lit(0)))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when the denominator is > 0, else NULL."""
    return F.when(denominator > 0, numerator / denominator)


def heat_rate(fuel_mmbtu: Column, generation_mwh: Column) -> Column:
    """Heat rate in Btu/kWh, defined only when fuel and generation are both > 0."""
    return F.when((generation_mwh > 0) & (fuel_mmbtu > 0),
                  (fuel_mmbtu * F.lit(1e6)) / (generation_mwh * F.lit(1e3)))


def join_codes(sep: str, *columns: ColumnLike) -> Column:
    """Codes joined by ``sep``; NULL when any part is NULL (unlike concat_ws)."""
    return F.concat(*[p for i, c in enumerate(columns)
                      for p in ([F.lit(sep)] if i else []) + [_col(c).cast("string")]])


def surrogate_key(columns: Iterable[ColumnLike], null_marker: str = "") -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts as ``null_marker``.

    Dates are written YYYY-MM-DD and integers in plain decimal, which is what
    ``cast('string')`` gives in Spark.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_marker)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def width_bucket(value: ColumnLike, low: float, high: float, buckets: int) -> Column:
    """Equal-width bucket: 0 below ``low``, ``buckets + 1`` at or above ``high``."""
    v = _col(value)
    inner = F.floor((v - F.lit(low)) / F.lit(high - low) * F.lit(buckets)).cast("int") + 1
    return (F.when(v.isNull(), None)
            .when(v < F.lit(low), F.lit(0))
            .when(v >= F.lit(high), F.lit(buckets + 1))
            .otherwise(inner))


EARTH_RADIUS_MILES = 3961.0
MILES_TO_KM = 1.60934


def haversine_distance(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike,
                       unit: str = "mi") -> Column:
    """Great-circle distance with an earth radius of 3961 miles; ``unit`` is 'mi' or 'km'."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
    return miles * F.lit(MILES_TO_KM) if unit == "km" else miles


def iso_midnight_text(date_col: ColumnLike) -> Column:
    """A date as ISO-8601 text at midnight UTC, e.g. 2020-01-01T00:00:00.000Z."""
    return F.date_format(_col(date_col).cast("date"), "yyyy-MM-dd'T'00:00:00.000'Z'")


def parse_iso_text(text_col: ColumnLike) -> Column:
    """ISO-8601 text such as 2020-01-01T00:00:00.000Z back to a timestamp (no time zone)."""
    return F.to_timestamp_ntz(_col(text_col), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))


def nan_to_null(c: ColumnLike) -> Column:
    """Replace floating NaN by NULL."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def empty_to_null(c: ColumnLike) -> Column:
    """Replace the empty string by NULL; blanks and other values are unchanged."""
    return F.nullif(_col(c), F.lit(""))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Apply :func:`empty_to_null` to every string column of ``df``."""
    return df.select([
        empty_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def month_start(date_col: ColumnLike) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date_col), "month")


def days_in_month(date_col: ColumnLike) -> Column:
    return F.dayofmonth(F.last_day(_col(date_col)))
