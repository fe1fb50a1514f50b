"""Data centers: geocoding, the dimension with dense ids and spatial lookups to plants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.operators.ids import dense_ids
from voltaframe.operators.spatial import nearest_planar, pairs_within_radius

MILES_PER_DEGREE = 69


def best_candidates(candidates: DataFrame, country: str = "us") -> DataFrame:
    """(query, latitude, longitude) of the lowest-ranked candidate per address in ``country``.

    Ties on rank go to the smaller latitude, then longitude; a grouped min
    over a struct, combined map-side.
    """
    best = F.min(F.struct("candidate_rank", "latitude", "longitude"))
    return (candidates.filter(F.col("country_code") == country)
            .groupBy("query").agg(best.alias("b"))
            .select("query", F.col("b.latitude").alias("_lat"), F.col("b.longitude").alias("_lon")))


def add_coordinate_columns(df: DataFrame) -> DataFrame:
    """Add NULL latitude/longitude columns when the table lacks them."""
    for c in ("latitude", "longitude"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    return df


def geocode(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """Set latitude/longitude from the best candidate with exactly the row's address.

    Rows with a NULL name or address, or without a candidate, get NULL.  Only
    distinct addresses meet the gazetteer, then the result joins back.
    """
    table = add_coordinate_columns(table)
    best = best_candidates(candidates)
    joined = table.join(best, F.col("address") == F.col("query"), "left")
    ok = F.col("name").isNotNull() & F.col("address").isNotNull()
    out_cols = []
    for c in table.columns:
        if c == "latitude":
            out_cols.append(F.when(ok, F.col("_lat")).alias("latitude"))
        elif c == "longitude":
            out_cols.append(F.when(ok, F.col("_lon")).alias("longitude"))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)


def data_center_dimension(table: DataFrame) -> DataFrame:
    """Restored data centers with a dense id by (name, address), binary order, NULLs last."""
    order = [F.col("name").asc_nulls_last(), F.col("address").asc_nulls_last()]
    return (dense_ids(table.select("name", "address", "latitude", "longitude"), order,
                      "data_center_id")
            .select("data_center_id", F.col("name").alias("data_center_name"), "address",
                    "latitude", "longitude"))


def with_coordinates(dim: DataFrame) -> DataFrame:
    return (dim.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("data_center_name", F.col("latitude").alias("dc_latitude"),
                    F.col("longitude").alias("dc_longitude")))


def nearest_plant(dim: DataFrame, plant_dim: DataFrame) -> DataFrame:
    """Nearest located plant per data-center row by planar degree distance, in miles (x69)."""
    found = nearest_planar(dim, plant_dim, "data_center_id", "plant_id_eia", "latitude",
                           "longitude", "latitude", "longitude")
    miles = F.round(F.col("distance") * MILES_PER_DEGREE, 2)
    return (dim.join(found, "data_center_id", "left")
            .select("data_center_name", "address", "latitude", "longitude",
                    F.col("plant_id_eia").alias("nearest_plant_id_eia"),
                    F.when(F.col("plant_id_eia").isNotNull(), miles)
                    .alias("nearest_plant_distance_miles")))


def plant_pairs_within(dim: DataFrame, plant_dim: DataFrame, radius_miles: float) -> DataFrame:
    dcs = dim.select("data_center_id", "data_center_name", "address",
                     F.col("latitude").alias("dc_latitude"), F.col("longitude").alias("dc_longitude"))
    plants = plant_dim.select("plant_id_eia", F.col("latitude").alias("_plat"),
                              F.col("longitude").alias("_plon"))
    pairs = pairs_within_radius(dcs, plants, "dc_latitude", "dc_longitude", "_plat", "_plon",
                                radius_miles)
    return pairs.select("data_center_name", "address", "dc_latitude", "dc_longitude",
                        "plant_id_eia", "distance_miles")


def nearby_generation(dim: DataFrame, plant_dim: DataFrame, fact: DataFrame, radius_miles: float,
                      since) -> DataFrame:
    """Per located data-center row: plants within the radius and their generation since ``since``.

    Plant generation is aggregated once per plant before it meets the pairs,
    so the pair join carries one small row per plant.
    """
    per_plant = (fact.filter(F.col("report_date") >= F.lit(since))
                 .groupBy("plant_id_eia").agg(F.sum("net_generation_mwh").alias("_gen")))
    located = dim.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "data_center_id", "data_center_name", "address",
        F.col("latitude").alias("dc_latitude"), F.col("longitude").alias("dc_longitude"))
    ids = plant_pairs_within_ids(dim, plant_dim, radius_miles)
    agg = (ids.join(per_plant, "plant_id_eia", "left")
           .groupBy("data_center_id")
           .agg(F.count(F.lit(1)).alias("plants_within"),
                F.sum("_gen").alias("nearby_generation_mwh")))
    return (located.join(agg, "data_center_id", "left")
            .select("data_center_name", "address", "dc_latitude", "dc_longitude",
                    F.coalesce("plants_within", F.lit(0)).alias("plants_within"),
                    "nearby_generation_mwh"))


def plant_pairs_within_ids(dim: DataFrame, plant_dim: DataFrame, radius_miles: float) -> DataFrame:
    """(data_center_id, plant_id_eia) of pairs within the radius."""
    dcs = dim.select("data_center_id", F.col("latitude").alias("_dlat"),
                     F.col("longitude").alias("_dlon"))
    plants = plant_dim.select("plant_id_eia", F.col("latitude").alias("_plat"),
                              F.col("longitude").alias("_plon"))
    return pairs_within_radius(dcs, plants, "_dlat", "_dlon", "_plat", "_plon",
                               radius_miles).select("data_center_id", "plant_id_eia")
