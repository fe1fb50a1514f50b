"""Generation and forecast load against the installed capacity of plants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.functions import classify
from voltaframe.functions.columns import days_in_month
from voltaframe.operators.spatial import chained_points, pairs_within_radius
from voltaframe.plans.forecasts import FOCUS_COUNTIES, FOCUS_STATE, FOCUS_ZONE
from voltaframe.plans.marts import fuel_key


def plant_capacity_factors(plant_months: DataFrame, capacity: DataFrame) -> DataFrame:
    """Monthly generation of each plant as a share of what its capacity of that year could produce."""
    rated = capacity.select("plant_id_eia", F.col("report_year").alias("_year"), "nameplate_capacity_mw")
    possible = F.col("nameplate_capacity_mw") * 24 * days_in_month("report_month_start")
    return (plant_months.withColumn("_year", F.year("report_month_start")).join(rated, ["plant_id_eia", "_year"], "left")
            .select("plant_id_eia", "report_month_start", "net_generation_mwh", "nameplate_capacity_mw",
                    F.when(F.col("nameplate_capacity_mw") > 0, F.col("net_generation_mwh") / possible).alias("capacity_factor")))


def carbon_mix_by_year(combined: DataFrame) -> DataFrame:
    """Yearly generation of each state by carbon intensity and dispatchability.

    The classes follow from a row's fuel code, so no dimension has to be joined;
    rows whose fuel key is incomplete are of unknown class.
    """
    known, code = fuel_key().isNotNull(), F.col("fuel_type_code_pudl")
    totals = combined.groupBy(
        "state", "report_year",
        F.when(known, classify.carbon_intensity(code)).otherwise("Unknown Carbon").alias("carbon_intensity"),
        F.when(known, classify.dispatchability(code)).otherwise("Unknown").alias("dispatchability")
    ).agg(F.sum("net_generation_mwh").alias("net_generation_mwh"))
    of_state = F.sum("net_generation_mwh").over(Window.partitionBy("state", "report_year"))
    return totals.withColumn("pct_of_state_generation",
                             F.col("net_generation_mwh") / F.nullif(of_state, F.lit(0.0)))


def supply_margin_outlook(outlook: DataFrame, plants: DataFrame, capacity: DataFrame) -> DataFrame:
    """Forecast peak load of the focus zone against the capacity of the plants in its service area.

    Years after the newest capacity report are held against that report.
    """
    area = plants.filter((F.col("state") == FOCUS_STATE) & F.col("county").isin(FOCUS_COUNTIES)).select("plant_id_eia")
    installed = (capacity.join(area, "plant_id_eia", "left_semi").groupBy(F.col("report_year").alias("capacity_year"))
                 .agg(F.sum("nameplate_capacity_mw").alias("capacity_mw")))
    newest = capacity.select(F.max("report_year")).scalar()
    spare = F.col("capacity_mw") - F.col("peak_mw")
    return (outlook.filter(F.col("zone_name") == FOCUS_ZONE)
            .withColumn("capacity_year", F.least("year", newest)).join(installed, "capacity_year", "left")
            .select("publication_year", "year", "peak_mw", "capacity_year", "capacity_mw", spare.alias("spare_capacity_mw"),
                    (spare / F.nullif("peak_mw", F.lit(0.0))).alias("reserve_margin")))


def load_pockets(data_centers: DataFrame, plants: DataFrame, capacity: DataFrame, step_miles: float = 10.0,
                 supply_miles: float = 25.0) -> DataFrame:
    """Groups of neighbouring data centers, and the capacity of the plants around each group.

    Sites belong together if steps of ``step_miles`` at most lead from one to the
    other.  A plant counts once for a pocket, however many of its sites lie
    within ``supply_miles``, with the capacity of the newest report.  Repeated
    rows change nothing, and plants without a reported capacity add none.
    """
    coordinates = ["latitude", "longitude"]
    sites = chained_points(data_centers, *coordinates, step_miles).withColumnRenamed("first", "pocket")
    tenants = (data_centers.join(sites, coordinates).select("pocket", "name", "address").distinct()
               .groupBy("pocket").agg(F.count("*").alias("data_center_count")))
    located = plants.select("plant_id_eia", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"))
    suppliers = (pairs_within_radius(sites, located, *coordinates, "_plat", "_plon", supply_miles)
                 .select("pocket", "plant_id_eia").distinct())
    newest = capacity.select(F.max("report_year")).scalar()
    rated = (capacity.filter(F.col("report_year") == newest).groupBy("plant_id_eia")
             .agg(F.max("nameplate_capacity_mw").alias("_mw")))
    supply = (suppliers.join(rated, "plant_id_eia", "left").groupBy("pocket")
              .agg(F.count("*").alias("plant_count"), F.sum("_mw").alias("capacity_mw")))
    return (sites.groupBy("pocket").agg(F.count("*").alias("site_count")).join(tenants, "pocket").join(supply, "pocket", "left")
            .select(F.col("pocket._lat").alias("anchor_latitude"), F.col("pocket._lon").alias("anchor_longitude"), "site_count",
                    "data_center_count", F.coalesce("plant_count", F.lit(0)).alias("plant_count"),
                    F.coalesce("capacity_mw", F.lit(0.0)).alias("capacity_mw")))
