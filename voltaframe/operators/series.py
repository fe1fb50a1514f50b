"""Series metrics: mean absolute scaled error and least-squares trend lines.

Both are grouped aggregates keyed by series, so every series is scored in
parallel and no series is ever brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mase(long: DataFrame, series: str, order: str, actual: str, forecast: str,
         seasonality: int = 1) -> DataFrame:
    """MASE per series over rows where actual and forecast are both present.

    Numerator: mean |a_i - f_i| over all n rows.  Denominator: mean
    |a_i - a_(i-s)| for i > s, by position in ``order`` after the filter.
    NULL when n <= s or the denominator is 0.
    """
    kept = long.filter(F.col(actual).isNotNull() & F.col(forecast).isNotNull())
    w = Window.partitionBy(series).orderBy(order)
    scored = kept.select(series, F.abs(F.col(actual) - F.col(forecast)).alias("_err"),
                         F.abs(F.col(actual) - F.lag(actual, seasonality).over(w)).alias("_naive"))
    agg = scored.groupBy(series).agg(F.count(F.lit(1)).alias("_n"), F.avg("_err").alias("_num"),
                                     F.avg("_naive").alias("_den"))
    return agg.select(series, F.when((F.col("_n") > seasonality) & (F.col("_den") != 0),
                                     F.col("_num") / F.col("_den")).alias("mase"))


def linear_trend(long: DataFrame, series: str, x: str, value: str) -> DataFrame:
    """Ordinary least squares of ``value`` on ``x`` per series, with fitted values per row.

    Slope and intercept are combined map-side into one row per series, which
    joins back, so a long series is never held by one task.  Fitted is NULL when a
    series has fewer than two distinct x.
    """
    two = F.min(x) < F.max(x)
    lines = long.groupBy(F.col(series).alias("_series")).agg(
        F.when(two, F.regr_slope(F.col(value), F.col(x))).alias("_slope"),
        F.when(two, F.regr_intercept(F.col(value), F.col(x))).alias("_intercept"))
    return (long.join(lines, F.col(series).eqNullSafe(F.col("_series")), "left")
            .withColumn("fitted", F.col("_intercept") + F.col("_slope") * F.col(x)).select(*long.columns, "fitted"))
