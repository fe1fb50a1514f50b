"""Actual generation of the focus service area against load-forecast vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.functions.columns import iso_midnight_text, nan_to_null
from voltaframe.operators.series import linear_trend, mase

FOCUS_STATE = "IL"
FOCUS_ZONE = "COMED"
# Counties of the focus service area, compared with exact spelling.
FOCUS_COUNTIES = [
    "Boone", "Bureau", "Carroll", "Cook", "DeKalb", "DuPage", "Ford", "Grundy", "Henry",
    "Iroquois", "Jo Daviess", "Kane", "Kankakee", "Kendall", "Lake", "LaSalle", "Lee",
    "Livingston", "Marshall", "McHenry", "Ogle", "Putnam", "Rock Island", "Stephenson",
    "Will", "Winnebago",
]
VINTAGES = list(range(2016, 2024))
VINTAGE_COLUMNS = [f"forecast_{y}" for y in VINTAGES]
AVF_COLUMNS = ["report_date", "forecast_year", "month", "actual_generation_gwh",
               *VINTAGE_COLUMNS]


def focus_actuals(summary: DataFrame) -> DataFrame:
    """Monthly generation of the focus counties in GWh, per report_date."""
    return (summary.filter((F.col("state") == FOCUS_STATE)
                           & F.col("county").isin(FOCUS_COUNTIES))
            .groupBy("report_date")
            .agg((F.sum("total_net_generation_mwh") / 1000).alias("actual_generation_gwh")))


def focus_forecasts(forecasts: DataFrame, horizon: int) -> DataFrame:
    return forecasts.filter((F.col("zone_name") == FOCUS_ZONE) & F.col("energy_gwh").isNotNull()
                            & F.col("month").between(1, 12) & (F.col("year") < horizon))


def _vintage_max(col: str = "energy_gwh") -> list:
    return [F.max(F.when(F.col("publication_year") == y, F.col(col))).alias(f"forecast_{y}")
            for y in VINTAGES]


def actual_vs_forecast(summary: DataFrame, forecasts: DataFrame, horizon: int = 2031) -> DataFrame:
    """One row per forecast month and matching actual date with each vintage's forecast."""
    actuals = (focus_actuals(summary)
               .select("report_date", "actual_generation_gwh",
                       F.year("report_date").alias("_y"), F.month("report_date").alias("_m")))
    f = focus_forecasts(forecasts, horizon)
    joined = f.join(actuals, (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m")),
                    "left")
    date = F.coalesce(F.col("report_date"), F.make_date("year", "month", F.lit(1)))
    return (joined.groupBy(F.col("year").alias("forecast_year"), "month",
                           date.alias("report_date"), "actual_generation_gwh")
            .agg(*_vintage_max())
            .select(*AVF_COLUMNS))


def load_outlook(forecasts: DataFrame) -> DataFrame:
    """Yearly energy and peak load per zone and vintage, beside the year and the vintage before.

    A year's energy needs all twelve months.  ``growth_ratio`` compares it with
    the year before in the same vintage, ``revision_ratio`` with the latest earlier
    vintage that has a value for the year.  Windows hold one row per year or per
    vintage.
    """
    energy = F.when(F.count("energy_gwh") == 12, F.sum("energy_gwh"))
    yearly = (forecasts.filter(F.col("month").between(1, 12)).groupBy("publication_year", "zone_name", "year")
              .agg(energy.alias("energy_gwh"), F.max("peak_mw").alias("peak_mw")))
    year_before = F.max("energy_gwh").over(
        Window.partitionBy("publication_year", "zone_name").orderBy("year").rangeBetween(-1, -1))
    vintage_before = F.last("energy_gwh", ignorenulls=True).over(
        Window.partitionBy("zone_name", "year").orderBy("publication_year").rowsBetween(Window.unboundedPreceding, -1))
    return yearly.select("publication_year", "zone_name", "year", "energy_gwh", "peak_mw",
                         (F.col("energy_gwh") / F.nullif(year_before, F.lit(0.0))).alias("growth_ratio"),
                         (F.col("energy_gwh") / F.nullif(vintage_before, F.lit(0.0))).alias("revision_ratio"))


def serve_actual_vs_forecast(avf: DataFrame) -> DataFrame:
    """ISO-8601 date text and NaN written as NULL, ordered by forecast month."""
    return (avf.select(iso_midnight_text("report_date").alias("report_date"), "forecast_year",
                       "month", *[nan_to_null(c).alias(c)
                                  for c in ["actual_generation_gwh", *VINTAGE_COLUMNS]])
            .orderBy("forecast_year", "month", "report_date"))


def vintages_long(avf: DataFrame) -> DataFrame:
    """(series, report_date, actual, forecast) with one row per vintage column and month."""
    return avf.unpivot(["report_date", "actual_generation_gwh"], VINTAGE_COLUMNS,
                       "series", "forecast")


def mase_by_vintage(avf: DataFrame, seasonality: int = 1) -> DataFrame:
    scored = mase(vintages_long(avf), "series", "report_date", "actual_generation_gwh",
                  "forecast", seasonality)
    names = avf.sparkSession.createDataFrame([(c,) for c in VINTAGE_COLUMNS], "series string")
    # every vintage gets a row, NULL when it has no scored points
    return names.join(scored, "series", "left").select("series", "mase")


def trend_lines(avf: DataFrame, latest: str = "forecast_2023") -> DataFrame:
    """Least-squares trend of the actual series and of the latest vintage, per month."""
    long = (avf.unpivot(["report_date"], ["actual_generation_gwh", latest], "series", "value")
            .filter(F.col("value").isNotNull())
            .withColumn("_x", F.unix_date("report_date").cast("double")))
    return (linear_trend(long, "series", "_x", "value")
            .select("report_date", "series", "value", "fitted"))


def actual_vs_forecast_by_name(summary: DataFrame, forecasts: DataFrame, simplified: DataFrame,
                               threshold: float = 80.0, horizon: int = 2025) -> DataFrame:
    """Actuals of focus-state plants whose name fuzzily matches a resource name of that year.

    Names are matched once per (year, name) by the blocked LCS-ratio join;
    the summary rows are then kept with a semi join on the matched names.
    """
    from voltaframe.operators.fuzzy import fuzzy_pairs
    from voltaframe.session import checkpoint_root

    rows = (summary.filter(F.col("state") == FOCUS_STATE)
            .select("report_date", "report_year", "total_net_generation_mwh",
                    F.upper("plant_name_eia").alias("_name")))
    names = (simplified.filter((F.col("zone_name") == FOCUS_ZONE)
                               & F.col("simplified_name").isNotNull())
             .select(F.col("file_year").alias("report_year"), "simplified_name"))
    # the distinct names are read several times by the blocked match: cut their
    # lineage once so the summary is not recomputed for each read
    checkpoint_root(summary.sparkSession)
    plant_names = rows.select("report_year", "_name").distinct().checkpoint()
    matched = (fuzzy_pairs(plant_names, names.distinct().checkpoint(), "report_year", "_name",
                           "simplified_name", threshold)
               .select("report_year", "_name").distinct())
    kept = rows.join(matched, ["report_year", "_name"], "left_semi")
    actuals = (kept.groupBy(F.year("report_date").alias("_y"), F.month("report_date").alias("_m"))
               .agg((F.sum("total_net_generation_mwh") / 1000).alias("actual_generation_gwh"))
               .withColumn("report_date", F.make_date("_y", "_m", F.lit(1))))
    f = (focus_forecasts(forecasts, horizon)
         .groupBy(F.col("year").alias("forecast_year"), "month").agg(*_vintage_max()))
    return (f.join(actuals, (F.col("forecast_year") == F.col("_y")) & (F.col("month") == F.col("_m")),
                   "left")
            .select(*AVF_COLUMNS))


def trend_lines_wide(trends: DataFrame) -> DataFrame:
    """Both series on one time axis: an outer join of the two series on report_date."""
    def side(series: str, prefix: str) -> DataFrame:
        return (trends.filter(F.col("series") == series)
                .select("report_date", F.col("value").alias(prefix),
                        F.col("fitted").alias(f"{prefix}_trend")))
    return (side("actual_generation_gwh", "actual")
            .join(side("forecast_2023", "forecast_2023"), "report_date", "full_outer")
            .orderBy("report_date"))


def error_by_horizon(avf: DataFrame) -> DataFrame:
    """Mean absolute percentage error of each vintage by years ahead of its publication.

    Months with a zero actual are left out of the percentage (they have no
    relative error); n_months counts the months that were scored.
    """
    long = vintages_long(avf).filter(F.col("actual_generation_gwh").isNotNull()
                                     & F.col("forecast").isNotNull()
                                     & (F.col("actual_generation_gwh") != 0))
    vintage = F.regexp_extract("series", r"(\d{4})$", 1).cast("int")
    horizon = (F.year("report_date") - vintage).alias("horizon_years")
    ape = F.abs(F.col("actual_generation_gwh") - F.col("forecast")) / F.abs(
        F.col("actual_generation_gwh"))
    return (long.groupBy("series", horizon)
            .agg(F.count(F.lit(1)).alias("n_months"), F.avg(ape).alias("mape")))
