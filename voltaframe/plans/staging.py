"""Staging: clean monthly generation rows and stack the regular and nuclear feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.classify import fuel_category, nuclear_fuel_category
from voltaframe.functions.columns import join_codes, month_start
from voltaframe.sources.schemas import GENERATION_MEASURES

def _plant_attributes() -> list:
    return [F.col("plant_name_eia"), F.col("state"), F.col("county"), F.col("city"),
            F.col("latitude").alias("plant_latitude"),
            F.col("longitude").alias("plant_longitude"), F.col("timezone")]
CODES = ["energy_source_code", "fuel_type_code_pudl", "fuel_type_code_agg", "prime_mover_code"]

COMBINED_COLUMNS = [
    "plant_id_eia", "generator_composite_id", "report_date", "report_year", "report_month",
    "report_month_start", "plant_name_eia", "state", "county", "city", "plant_latitude",
    "plant_longitude", "timezone", "energy_source_code", "fuel_type_code_pudl",
    "fuel_type_code_agg", "prime_mover_code", "fuel_category", *GENERATION_MEASURES,
    "data_maturity", "generation_source", "nuclear_unit_id",
]


def _plant_lookup(plants: DataFrame) -> DataFrame:
    # The register is unique on plant_id_eia, so the left join keeps the row count.
    # No broadcast hint: Spark broadcasts it only when its measured size is small,
    # and AQE splits the skewed pseudo-plant partition otherwise.
    return plants.select("plant_id_eia", "plant_name_eia", "state", "county", "city",
                         "latitude", "longitude", "timezone")


def _kept(generation: DataFrame) -> DataFrame:
    return generation.filter(F.col("net_generation_mwh").isNotNull()
                             & (F.col("net_generation_mwh") >= 0))


def plant_months(regular: DataFrame, nuclear: DataFrame) -> DataFrame:
    """Generation per plant and month over the rows that staging keeps of both feeds.

    Needs no plant attributes, so the register isn't read.
    """
    rows = [_kept(feed).select("plant_id_eia", month_start("report_date").alias("report_month_start"), "net_generation_mwh")
            for feed in (regular, nuclear)]
    return (rows[0].unionByName(rows[1]).groupBy("plant_id_eia", "report_month_start")
            .agg(F.sum("net_generation_mwh").alias("net_generation_mwh")))


def _stage(generation: DataFrame, plants: DataFrame, unit_cols: list[str],
           category, generator_id, source: str) -> DataFrame:
    joined = _kept(generation).join(_plant_lookup(plants), "plant_id_eia", "left")
    return joined.select(
        "plant_id_eia", "report_date", *unit_cols, *_plant_attributes(), *CODES,
        *GENERATION_MEASURES, "data_maturity",
        F.year("report_date").alias("report_year"),
        F.month("report_date").alias("report_month"),
        month_start("report_date").alias("report_month_start"),
        category(F.col("fuel_type_code_pudl")).alias("fuel_category"),
        generator_id.alias("generator_composite_id"),
        F.lit(source).alias("generation_source"),
    )


def stage_regular(generation: DataFrame, plants: DataFrame) -> DataFrame:
    """Regular generation rows with non-negative generation, plant attributes and calendar fields."""
    return _stage(generation, plants, [], fuel_category,
                  join_codes("_", "plant_id_eia", "energy_source_code", "prime_mover_code"),
                  "regular")


def stage_nuclear(nuclear: DataFrame, plants: DataFrame) -> DataFrame:
    """Nuclear unit rows, staged like the regular feed with a unit-based generator id."""
    return _stage(nuclear, plants, ["nuclear_unit_id"], nuclear_fuel_category,
                  join_codes("_", "plant_id_eia", "nuclear_unit_id"), "nuclear")


def combine(regular: DataFrame, nuclear: DataFrame) -> DataFrame:
    """Bag union of both staged feeds, matched by name; regular rows get a NULL unit id."""
    reg = regular.withColumn("nuclear_unit_id", F.lit(None).cast("string"))
    return (reg.select(*COMBINED_COLUMNS)
            .unionByName(nuclear.select(*COMBINED_COLUMNS)))
