"""Dimensions, the generation fact and the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.functions import classify
from voltaframe.functions.columns import days_in_month, guarded_ratio, heat_rate, join_codes
from voltaframe.sources.schemas import GENERATION_MEASURES

SUMMED = GENERATION_MEASURES[:5]


def fuel_key(df_cols=("fuel_type_code_pudl", "energy_source_code", "prime_mover_code")):
    """Fuel dimension key: the three codes joined by '|', NULL if any is NULL."""
    return join_codes("|", *df_cols)


def fuel_dimension(combined: DataFrame) -> DataFrame:
    """One row per distinct fuel/source/mover/category combination with its classes."""
    code = F.col("fuel_type_code_pudl")
    return (combined.select("fuel_type_code_pudl", "energy_source_code", "prime_mover_code",
                            "fuel_category").distinct()
            .select(fuel_key().alias("fuel_dim_key"), "fuel_type_code_pudl",
                    "energy_source_code", "prime_mover_code", "fuel_category",
                    classify.fuel_source_type(code).alias("fuel_source_type"),
                    classify.carbon_intensity(code).alias("carbon_intensity"),
                    classify.prime_mover_description(F.col("prime_mover_code"))
                    .alias("prime_mover_description"),
                    classify.dispatchability(code).alias("dispatchability")))


def plant_dimension(plants: DataFrame, combined: DataFrame) -> DataFrame:
    """Every registered plant with its generation span, fuel list and classes."""
    per_plant = (combined.groupBy("plant_id_eia")
                 .agg(F.min("report_date").alias("first_generation_date"),
                      F.max("report_date").alias("last_generation_date"),
                      # at most one entry per fuel code, so the set stays small
                      F.sort_array(F.collect_set("fuel_type_code_pudl")).alias("fuel_types_list")))
    count = F.size("fuel_types_list").cast("bigint")
    no_date = F.lit("1900-01-01").cast("date")
    return (plants.join(per_plant, "plant_id_eia", "left")
            .select(*[F.col(c) for c in plants.columns],
                    F.coalesce("first_generation_date", no_date).alias("first_generation_date"),
                    F.coalesce("last_generation_date", no_date).alias("last_generation_date"),
                    F.when(F.col("fuel_types_list").isNull(), F.lit(0).cast("bigint"))
                    .otherwise(count).alias("fuel_types_count"),
                    F.coalesce("fuel_types_list", F.array().cast("array<string>"))
                    .alias("fuel_types_list"),
                    classify.fuel_count_class(F.coalesce(count, F.lit(0)))
                    .alias("plant_fuel_classification"),
                    classify.census_region(F.col("state")).alias("census_region")))


def _aggregated(combined: DataFrame, keys: list[str]) -> DataFrame:
    """Sums, weighted heat content, exact id counts and record counts per ``keys``.

    Grouping by the generator first makes each id one row, so both distinct
    counts are plain counts, without copies of the input or sets: a nuclear
    unit's generator id names the unit.
    """
    maturity = F.col("data_maturity")
    per_generator = combined.groupBy(*keys, "generator_composite_id").agg(
        *[F.sum(m).alias(m) for m in SUMMED],
        F.sum(F.col("fuel_mmbtu_per_unit") * F.col("fuel_consumed_units")).alias("_heat"),
        F.count("nuclear_unit_id").alias("_unit_rows"),
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(maturity == "final", 1)).alias("_final"),
        F.count(F.when(maturity != "final", 1)).alias("_provisional"),
        F.min("plant_latitude").alias("plant_latitude"), F.min("plant_longitude").alias("plant_longitude"))
    return per_generator.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in SUMMED],
        guarded_ratio(F.sum("_heat"), F.sum("fuel_consumed_units")).alias("avg_fuel_mmbtu_per_unit"),
        F.count("generator_composite_id").alias("generator_count"), F.count(F.when(F.col("_unit_rows") > 0, 1)).alias("nuclear_unit_count"),
        F.sum("_rows").alias("total_records"), F.sum("_final").alias("final_records"),
        F.sum("_provisional").alias("provisional_records"),
        F.min("plant_latitude").alias("plant_latitude"), F.min("plant_longitude").alias("plant_longitude"))


CORE_COLUMNS = ["plant_id_eia", "report_date", "fuel_dim_key", *SUMMED, "avg_fuel_mmbtu_per_unit",
                "heat_rate_btu_per_kwh", "generator_count", "nuclear_unit_count", "final_records",
                "provisional_records", "total_records"]


def generation_core(combined: DataFrame) -> DataFrame:
    """Generation per plant, month and fuel key with ratios and counts, and the plant's state as ``_state``."""
    # one state per plant id, as in the register, so the state as a key adds no groups
    return (_aggregated(combined.withColumn("fuel_dim_key", fuel_key()).withColumnRenamed("state", "_state"),
                        ["plant_id_eia", "report_date", "fuel_dim_key", "_state"])
            .withColumn("heat_rate_btu_per_kwh", heat_rate(F.col("fuel_consumed_for_electricity_mmbtu"),
                                                           F.col("net_generation_mwh")))
            .select(*CORE_COLUMNS, "_state"))


def generation_fact(combined: DataFrame) -> DataFrame:
    """The core fact with each row's share of its plant's and its state's generation.

    The plant share is a window over the aggregated fact rows (one small
    partition per plant and month).  The state total comes from a grouped sum
    over the combined rows, which already carry the register's state, and
    joins back: the fact aggregation runs once, and a state holding most rows
    is summed map-side instead of forming one window partition.
    """
    plant_total = F.sum("net_generation_mwh").over(
        Window.partitionBy("plant_id_eia", "report_date"))
    with_share = generation_core(combined).withColumn("pct_of_plant_generation",
                                  F.try_divide(F.col("net_generation_mwh"),
                                               F.nullif(plant_total, F.lit(0.0))))
    state_totals = (combined.groupBy(F.col("state").alias("_s"), F.col("report_date").alias("_d"))
                    .agg(F.sum("net_generation_mwh").alias("_state_total")))
    joined = with_share.join(state_totals,
                             F.col("_state").eqNullSafe(F.col("_s"))
                             & (F.col("report_date") == F.col("_d")), "left")
    return joined.select(
        *CORE_COLUMNS, "pct_of_plant_generation",
        F.try_divide(F.col("net_generation_mwh"), F.nullif(F.col("_state_total"), F.lit(0.0)))
        .alias("pct_of_state_generation"))


SUMMARY_KEYS = ["report_date", "report_year", "report_month", "report_month_start", "state",
                "county", "city", "plant_id_eia", "plant_name_eia", "fuel_category",
                "fuel_type_code_agg", "energy_source_code", "prime_mover_code"]


def monthly_generation_summary(combined: DataFrame) -> DataFrame:
    """Monthly totals per plant, place and fuel with counts, coordinates and heat rate."""
    agg = _aggregated(combined, SUMMARY_KEYS).withColumnsRenamed(
        {m: f"total_{m}" for m in SUMMED} | {"total_records": "record_count"})
    return agg.select(
        *SUMMARY_KEYS, *[f"total_{m}" for m in SUMMED], "avg_fuel_mmbtu_per_unit",
        "generator_count", "nuclear_unit_count", "record_count", "final_records",
        "provisional_records", "plant_latitude", "plant_longitude",
        heat_rate(F.col("total_fuel_consumed_for_electricity_mmbtu"),
                  F.col("total_net_generation_mwh")).alias("heat_rate_btu_per_kwh"),
        days_in_month("report_month_start").alias("days_in_month"))
