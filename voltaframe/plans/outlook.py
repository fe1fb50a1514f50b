"""Forecasts of monthly generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A month is forecast from the same month and its neighbours in so many earlier years.
YEARS, AROUND = 5, 1
HORIZON = 12


def forecast_generation(combined: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Monthly generation per state and fuel category for the twelve months after ``cutoff``.

    The forecast is the median of what the series held in the same season of
    the last years: unlike last year's value it isn't thrown off by one unusual
    month.  Months without rows count as 0.  Only rows up to the cutoff are used;
    by default it lies a year before the newest month, so that the forecast can be
    judged.
    """
    series = ["state", "fuel_category"]
    number = F.year("report_month_start") * 12 + F.month("report_month_start") - 1
    end = (F.lit(cutoff.year * 12 + cutoff.month - 1) if cutoff
           else combined.select(F.max(number) - HORIZON).scalar())
    monthly = (combined.withColumn("_month", number).filter(F.col("_month") <= end).groupBy(*series, "_month")
               .agg(F.sum("net_generation_mwh").alias("_mwh")))
    first = combined.select(F.min(number)).scalar()
    # one entry per month, so a series is a short row
    history = monthly.groupBy(*series).agg(F.map_from_entries(F.collect_list(F.struct("_month", "_mwh"))).alias("_history"))
    history = history.withColumn("_first", first).withColumn("_end", end)
    seasons = F.array(*[F.lit(offset - 12 * year) for year in range(1, YEARS + 1) for offset in range(-AROUND, AROUND + 1)])
    target = history.select("*", F.explode(F.sequence(F.col("_end") + 1, F.col("_end") + HORIZON)).alias("_target"))
    months = F.filter(F.transform(seasons, lambda lag: F.col("_target") + lag), lambda m: m.between(F.col("_first"), F.col("_end")))
    values = F.array_sort(F.transform(months, lambda m: F.coalesce(F.try_element_at("_history", m), F.lit(0.0))))
    n = F.size("_values")
    middle = (F.get("_values", F.floor((n - 1) / 2).cast("int")) + F.get("_values", F.floor(n / 2).cast("int"))) / 2
    return target.withColumn("_values", values).select(
        *series, F.make_date(F.floor(F.col("_target") / 12).cast("int"), F.col("_target") % 12 + 1, F.lit(1)).alias("report_month_start"),
        F.coalesce(middle, F.lit(0.0)).alias("forecast_mwh"))
