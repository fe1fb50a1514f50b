"""Capacity-resource unit names reduced to key words for matching plant names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.functions.text import resource_key_words
from voltaframe.operators.fuzzy import best_matches

FOCUS_STATE, FOCUS_ZONE = "IL", "COMED"


def simplify_resource_names(units: DataFrame) -> DataFrame:
    """First key word of each unit name, upper-cased (NULL when none)."""
    words = resource_key_words(F.col("unit_name"))
    return units.select("file_year", "zone_name", "row_number",
                        F.upper(F.get(words, 0)).alias("simplified_name"))


def names_by_year(simplified: DataFrame, zone: str = FOCUS_ZONE) -> DataFrame:
    """Distinct simplified names per year at their first row, numbered by first appearance.

    The ranking window is partitioned by list year, and each year holds one
    row per distinct name after the grouped first-appearance step.
    """
    firsts = (simplified.filter((F.col("zone_name") == zone) & F.col("simplified_name").isNotNull())
              .groupBy("file_year", "simplified_name")
              .agg(F.min("row_number").alias("_first")))
    w = Window.partitionBy("file_year").orderBy("_first", "simplified_name")
    return firsts.select("file_year", F.row_number().over(w).alias("position"), "simplified_name")


def short_names(units: DataFrame, zone: str = FOCUS_ZONE) -> DataFrame:
    """Distinct short names (up to three key words, case kept) per list year."""
    words = resource_key_words(F.col("unit_name"))
    return (units.filter((F.col("zone_name") == zone) & F.col("unit_name").isNotNull())
            .select("file_year", F.array_join(F.slice(words, 1, 3), " ").alias("plant_name"))
            .distinct())


def name_set(units: DataFrame, year: int, zone: str = FOCUS_ZONE) -> DataFrame:
    """The short names of one list year."""
    return short_names(units.filter(F.col("file_year") == year), zone).select("plant_name")


def plant_crosswalk(units: DataFrame, plants: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Each short name of each list year with the most similarly named plant of the focus state.

    Plant names are compared in upper case, and each distinct name is matched
    once for all years.  Names without a plant above ``threshold`` keep NULLs.
    """
    names = short_names(units).withColumnRenamed("plant_name", "resource_name")
    candidates = plants.filter((F.col("state") == FOCUS_STATE) & F.col("plant_name_eia").isNotNull()).select(
        F.upper("plant_name_eia").alias("_name"), "plant_id_eia", "plant_name_eia")
    best = best_matches(names, candidates, "resource_name", "_name", "plant_id_eia", threshold)
    return names.join(best, "resource_name", "left").select(
        "file_year", "resource_name", "plant_id_eia", "plant_name_eia", F.col("ratio").alias("similarity"))


def names_wide(by_year: DataFrame, years: list[int]) -> DataFrame:
    """The ragged display table: one column per list year, names in order of first appearance.

    Pivots the long (file_year, position, simplified_name) form; a year with
    fewer names is padded with NULL.  ``years`` is given so no extra job has
    to find the pivot values.
    """
    return (by_year.groupBy("position").pivot("file_year", years)
            .agg(F.first("simplified_name")).orderBy("position"))
