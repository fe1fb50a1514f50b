"""Served read queries over the marts: maps, charts, rankings and derived columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.functions.classify import FUEL_CATEGORIES
from voltaframe.functions.columns import iso_midnight_text, width_bucket
from voltaframe.operators.reshape import pivot
from voltaframe.plans.datacenters import with_coordinates
from voltaframe.plans.forecasts import mase_by_vintage, serve_actual_vs_forecast

# Bounding box of the focus state (inclusive degrees).
BOX_LAT = (36.970298, 42.508481)
BOX_LON = (-91.513079, -87.019935)
DEFAULT_AS_OF = dt.date(2025, 7, 1)


def plants_in_box_primary_fuel(plant_dim: DataFrame, fact: DataFrame,
                               fuel_dim: DataFrame) -> DataFrame:
    """Plants in the box with total positive generation and their largest fuel's source type.

    Pairs are aggregated once at (name, latitude, longitude, fuel key); the
    per-place totals and the per-name primary fuel are windows over that small
    table, all partitioned by plant name, so the fact is read once and one
    shuffle serves every window.  The primary fuel is chosen per plant name
    (same-named plants share it).
    """
    located = plant_dim.filter(F.col("latitude").between(*BOX_LAT)
                               & F.col("longitude").between(*BOX_LON)).select(
        "plant_id_eia", "plant_name_eia", "latitude", "longitude")
    pairs = (fact.filter(F.col("net_generation_mwh") > 0)
             .select("plant_id_eia", "fuel_dim_key", "net_generation_mwh")
             .join(located, "plant_id_eia"))
    finest = (pairs.groupBy("plant_name_eia", "latitude", "longitude", "fuel_dim_key")
              .agg(F.sum("net_generation_mwh").alias("_gen")))
    fuel_total = F.sum("_gen").over(Window.partitionBy("plant_name_eia", "fuel_dim_key"))
    ranked = finest.withColumn("_fuel_total", fuel_total)
    by_rank = Window.partitionBy("plant_name_eia").orderBy(
        F.col("_fuel_total").desc(), F.col("fuel_dim_key").asc_nulls_last())
    place = Window.partitionBy("plant_name_eia", "latitude", "longitude")
    per_place = (ranked
                 .withColumn("_primary", F.first("fuel_dim_key").over(by_rank))
                 .withColumn("total_net_generation_mwh", F.sum("_gen").over(place))
                 .select("plant_name_eia", "latitude", "longitude", "total_net_generation_mwh",
                         "_primary")
                 .distinct())
    types = fuel_dim.select(F.col("fuel_dim_key").alias("_primary"), "fuel_source_type").distinct()
    return (per_place.join(types, "_primary", "left")
            .select("plant_name_eia", F.col("latitude").alias("pp_latitude"),
                    F.col("longitude").alias("pp_longitude"), "total_net_generation_mwh",
                    F.col("fuel_source_type").alias("primary_fuel_source_type"))
            .orderBy(F.col("total_net_generation_mwh").desc()))


def monthly_mix(summary: DataFrame, state: str | None = None) -> DataFrame:
    """Generation by report month and fuel category, dates as ISO-8601 text."""
    rows = summary.filter(F.col("state") == state) if state is not None else summary
    return (rows.groupBy("report_date", "fuel_category")
            .agg(F.sum("total_net_generation_mwh").alias("generation_mwh"))
            .orderBy("report_date", "fuel_category")
            .select(iso_midnight_text("report_date").alias("report_date"), "fuel_category",
                    "generation_mwh"))


def _since(start: dt.date, months_back: int = 0):
    """report_date >= start - months_back, plus the implied report_year bound.

    The year bound is redundant for the result but lets a summary stored
    partitioned by report_year skip whole years.
    """
    y, m = start.year, start.month - months_back
    while m < 1:
        y, m = y - 1, m + 12
    return ((F.col("report_date") >= F.add_months(F.lit(start), -months_back))
            & (F.col("report_year") >= y))


def state_rollup(summary: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return (summary.filter(_since(as_of, 12) & F.col("state").isNotNull())
            .groupBy("state")
            .agg(F.sum("total_net_generation_mwh").alias("total_generation_mwh"),
                 F.avg("heat_rate_btu_per_kwh").alias("avg_heat_rate"),
                 F.count_distinct("plant_id_eia").alias("plant_count"))
            .orderBy(F.col("total_generation_mwh").desc_nulls_last()))


def fuel_mix_since(summary: DataFrame, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    return (summary.filter(_since(since) & F.col("fuel_category").isNotNull())
            .groupBy("report_date", "report_year", "report_month", "fuel_category")
            .agg(F.sum("total_net_generation_mwh").alias("generation_mwh"),
                 F.sum("total_fuel_consumed_mmbtu").alias("fuel_consumed_mmbtu")))


def efficiency_ranking(summary: DataFrame, as_of: dt.date = DEFAULT_AS_OF, top: int = 50,
                       min_rows: int = 6, min_generation: float = 1000.0) -> DataFrame:
    """Groups with the lowest mean heat rate over the last twelve months (a top-k report)."""
    keys = ["plant_name_eia", "state", "fuel_category"]
    rows = summary.filter(_since(as_of, 12)
                          & F.col("heat_rate_btu_per_kwh").isNotNull()
                          & (F.col("total_net_generation_mwh") > min_generation))
    grouped = (rows.groupBy(*keys)
               .agg(F.avg("heat_rate_btu_per_kwh").alias("avg_heat_rate"),
                    F.sum("total_net_generation_mwh").alias("total_generation_mwh"),
                    F.avg("avg_fuel_mmbtu_per_unit").alias("avg_fuel_quality"),
                    F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") >= min_rows).drop("_n"))
    return grouped.orderBy(F.col("avg_heat_rate").asc(),
                           *[F.col(k).asc_nulls_last() for k in keys]).limit(top)


def heat_rate_histogram(fact: DataFrame, low: float = 0.0, high: float = 20000.0,
                        buckets: int = 20) -> DataFrame:
    return (fact.filter(F.col("heat_rate_btu_per_kwh").isNotNull())
            .groupBy(width_bucket("heat_rate_btu_per_kwh", low, high, buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("fact_rows")))


def unmatched_fuel_keys(fact: DataFrame, fuel_dim: DataFrame) -> DataFrame:
    """Fact rows whose fuel key is NULL or has no dimension row, counted in one pass."""
    keys = (fuel_dim.select(F.col("fuel_dim_key").alias("_known"))
            .filter(F.col("_known").isNotNull()).distinct())
    reason = (F.when(F.col("fuel_dim_key").isNull(), "null_key")
              .when(F.col("_known").isNull(), "no_dimension_row"))
    return (fact.select("fuel_dim_key", "net_generation_mwh")
            .join(keys, F.col("fuel_dim_key") == F.col("_known"), "left")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("net_generation_mwh").alias("net_generation_mwh")))


def fuel_counts_by_state(combined: DataFrame) -> DataFrame:
    return pivot(combined, ["state"], "fuel_category", FUEL_CATEGORIES, agg="sum")


FACT_MEASURES = ["net_generation_mwh", "fuel_consumed_mmbtu",
                 "fuel_consumed_for_electricity_mmbtu", "fuel_consumed_units",
                 "fuel_consumed_for_electricity_units"]


def fact_measures_long(fact: DataFrame) -> DataFrame:
    keys = ["plant_id_eia", "report_date", "fuel_dim_key"]
    return (fact.select(*keys, *[F.col(m).cast("double") for m in FACT_MEASURES])
            .unpivot(keys, FACT_MEASURES, "measure", "value"))


def latest_date(df: DataFrame, column: str = "report_date",
                default: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    return df.agg(F.coalesce(F.max(column), F.lit(default)).alias(f"latest_{column}"))


def approx_generators(staged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct generator ids per state and month (no exact distinct shuffle)."""
    return (staged.groupBy("state", "report_date")
            .agg(F.approx_count_distinct("generator_composite_id", rsd).cast("double")
                 .alias("approx_generators")))


def month_spine(df: DataFrame, column: str = "report_date") -> DataFrame:
    """Month starts from the first month of ``column`` up to, excluding, the month after its last."""
    bounds = df.agg(F.trunc(F.min(column), "month").alias("_s"),
                    F.add_months(F.trunc(F.max(column), "month"), 1).alias("_e"))
    seq = F.sequence(F.col("_s"), F.col("_e"), F.expr("interval 1 month"))
    return (bounds.filter(F.col("_s").isNotNull())
            .select(F.explode(F.filter(seq, lambda d: d < F.col("_e"))).alias("date_month")))


def missing_months(summary: DataFrame) -> DataFrame:
    """Expected monthly dates between the first and last summary date with no summary row."""
    # one entry per date, so the set stays small and the summary is read once
    seen = summary.agg(F.collect_set("report_date").alias("_seen")).filter(F.size("_seen") > 0)
    first, last = F.array_min("_seen"), F.array_max("_seen")
    k = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)
    expected = F.transform(F.sequence(F.lit(0), k), lambda i: F.add_months(first, i))
    return seen.select(F.explode(F.array_except(expected, "_seen")).alias("report_date"))


def dashboard_feeds(warehouse) -> dict[str, DataFrame]:
    """The rows of every dashboard feed by feed name, all from one model graph."""
    avf, summary = warehouse.actual_vs_forecast, warehouse.monthly_generation_summary
    return {
        "il-data-centers": with_coordinates(warehouse.data_center_dimension),
        "il-power-plants": plants_in_box_primary_fuel(warehouse.src.plants, warehouse.generation_core,
                                                      warehouse.fuel_dimension),
        "us-monthly-generation": monthly_mix(summary),
        "il-monthly-generation": monthly_mix(summary, "IL"),
        "actual-vs-forecast": serve_actual_vs_forecast(avf),
        "actual-vs-forecast-mase": mase_by_vintage(avf),
    }


def generation_by_census_region(summary: DataFrame) -> DataFrame:
    """Monthly generation per census region and fuel category (region from the plant's state)."""
    from voltaframe.functions.classify import census_region
    return (summary.groupBy("report_date", census_region(F.col("state")).alias("census_region"),
                            "fuel_category")
            .agg(F.sum("total_net_generation_mwh").alias("generation_mwh"),
                 F.count_distinct("plant_id_eia").alias("plant_count")))


def primary_fuel_by_plant(fact: DataFrame, fuel_dim: DataFrame) -> DataFrame:
    """Each plant's largest fuel key by positive generation, keyed by plant id.

    Unlike the name-keyed primary fuel of the map query, same-named plants do
    not share a fuel here.  The ranking window holds one row per fuel key of a
    plant, a number bounded by the fuel dimension.
    """
    per_key = (fact.filter(F.col("net_generation_mwh") > 0)
               .groupBy("plant_id_eia", "fuel_dim_key")
               .agg(F.sum("net_generation_mwh").alias("_gen")))
    w = Window.partitionBy("plant_id_eia").orderBy(F.col("_gen").desc(),
                                                  F.col("fuel_dim_key").asc_nulls_last())
    totals = Window.partitionBy("plant_id_eia")
    ranked = (per_key.withColumn("_rn", F.row_number().over(w))
              .withColumn("_total", F.sum("_gen").over(totals)).filter(F.col("_rn") == 1))
    types = fuel_dim.select("fuel_dim_key", "fuel_source_type").distinct()
    return (ranked.join(types, "fuel_dim_key", "left")
            .select("plant_id_eia", F.col("fuel_dim_key").alias("primary_fuel_dim_key"),
                    F.col("fuel_source_type").alias("primary_fuel_source_type"),
                    F.col("_gen").alias("primary_fuel_generation_mwh"),
                    (F.col("_gen") / F.col("_total")).alias("primary_fuel_share")))
