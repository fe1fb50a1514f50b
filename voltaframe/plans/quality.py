"""The configured data checks and declared tests of the warehouse.

Every check is a function of the model graph returning its violating rows;
:data:`CHECKS` lists them with default parameters for the threshold runner.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.operators import checks as C
from voltaframe.operators.gates import GateCheck
from voltaframe.plans.served import missing_months
from voltaframe.plans.warehouse import Warehouse
from voltaframe.sources import snapshots
from voltaframe.sources.schemas import SOURCES
from voltaframe.sources.tables import read_raw_columns

GEN_KEY = ["plant_id_eia", "report_date", "energy_source_code", "prime_mover_code"]


def check_accepted_range(w: Warehouse, min_value: float = 17, max_value: float = 72) -> DataFrame:
    """Plants whose latitude lies outside [min, max] (NULL passes)."""
    return C.accepted_range(w.src.plants, "latitude", min_value, max_value).select(
        "plant_id_eia", "latitude")


def check_accepted_values(w: Warehouse, values=("final", "provisional")) -> DataFrame:
    """Maturity values outside the accepted list, with their row counts."""
    return C.accepted_values(w.src.generation_fuel, "data_maturity", values)


def check_at_least_one(w: Warehouse) -> DataFrame:
    """Plants whose generation rows never report fuel units."""
    return C.at_least_one(w.src.generation_fuel, "fuel_consumed_units", ["plant_id_eia"])


def check_cardinality_equality(w: Warehouse) -> DataFrame:
    """(plant id, row count) pairs found in only one of generation and the register."""
    return C.cardinality_equality(w.src.generation_fuel, "plant_id_eia", w.src.plants,
                                  "plant_id_eia")


def check_columns_equal(w: Warehouse) -> DataFrame:
    """Fact rows whose total record count is not final plus provisional."""
    fact = w.generation_core.select(
        "plant_id_eia", "report_date", "fuel_dim_key", F.col("total_records").alias("actual"),
        (F.col("final_records") + F.col("provisional_records")).alias("expected"))
    return C.columns_equal(fact, F.col("actual"), F.col("expected"))


def check_equal_rowcount(w: Warehouse) -> DataFrame:
    """Report dates whose source and staged row counts differ (one-sided dates count 0)."""
    return C.equal_rowcount(w.src.generation_fuel, w.stage_generation, ["report_date"])


def check_equality(w: Warehouse) -> DataFrame:
    """Rows that differ between the newest and the previous data-center snapshot."""
    cols = ["name", "address", "latitude", "longitude"]
    return C.one_sided(snapshots.two_newest_snapshots(w.src.data_center_snapshots), "is_newest", cols,
                       "which_diff", "a_minus_b", "b_minus_a")


def check_expression_is_true(w: Warehouse) -> DataFrame:
    """Generation rows burning more fuel for electricity than in total."""
    return C.expression_is_true(
        w.src.generation_fuel,
        F.col("fuel_consumed_for_electricity_mmbtu") <= F.col("fuel_consumed_mmbtu"))


def check_fewer_rows_than(w: Warehouse) -> DataFrame:
    """Dates where the nuclear feed does not have fewer rows than the regular feed."""
    return C.fewer_rows_than(w.src.generation_fuel_nuclear, w.src.generation_fuel,
                             ["report_date"])


def check_mutually_exclusive_ranges(w: Warehouse) -> DataFrame:
    """Monthly reporting ranges overlapping the next one per plant, source and mover."""
    d = F.col("report_date")
    return C.mutually_exclusive_ranges(
        w.src.generation_fuel, d, F.add_months(d, 1),
        ["plant_id_eia", "energy_source_code", "prime_mover_code"], gaps="allowed",
        split_by=F.year(d))


def check_not_accepted_values(w: Warehouse, values=("incremental_ytd",)) -> DataFrame:
    """Forbidden maturity values present in the generation source."""
    return C.not_accepted_values(w.src.generation_fuel, "data_maturity", values)


def check_not_constant(w: Warehouse) -> DataFrame:
    """Plants whose non-NULL net generation never varies."""
    return C.not_constant(w.src.generation_fuel, "net_generation_mwh", ["plant_id_eia"])


def check_not_empty_string(w: Warehouse) -> DataFrame:
    """Plants whose street address is empty once spaces are trimmed."""
    return C.not_empty_string(w.src.plants, "street_address").select(
        "plant_id_eia", "street_address")


def check_not_null_proportion(w: Warehouse, at_least: float = 0.95,
                              at_most: float = 1.0) -> DataFrame:
    """States whose share of plants with a latitude is outside the accepted range."""
    return C.not_null_proportion(w.src.plants, "latitude", at_least, at_most, ["state"])


def check_recency(w: Warehouse, as_of: dt.date = dt.date(2025, 7, 1),
                  allowance: str = "6 months") -> DataFrame:
    """States whose latest staged month is older than the allowance before the as-of date."""
    return C.recency(w.stage_generation, "report_date", as_of, allowance, ["state"])


def check_relationships_where(w: Warehouse, since: str = "2010-01-01") -> DataFrame:
    """Recent generation rows whose plant id is not in the register."""
    return C.relationships_where(w.src.generation_fuel, "plant_id_eia", w.src.plants,
                                 "plant_id_eia", from_condition=f"report_date >= date'{since}'"
                                 ).select("plant_id_eia")


def check_sequential_values(w: Warehouse) -> DataFrame:
    """Landed forecast months not following the previous month of their group."""
    return C.sequential_values(w.forecasts, "month", 1,
                               ["publication_year", "zone_name", "year"]).select(
        "publication_year", "zone_name", "year", "month", "previous_month")


def check_unique_combination(w: Warehouse) -> DataFrame:
    """Plant, month, source and mover combinations reported more than once."""
    return C.unique_combination(w.src.generation_fuel, GEN_KEY)


# Documented column sets are the declared schemas of the input tables.
DOCUMENTED_TABLES = ["plants", "generation_fuel", "generation_fuel_nuclear", "forecast_sheets",
                     "forecast_rows", "listing_pages", "data_center_snapshots",
                     "geocode_candidates", "resource_units"]


def check_table_columns(w: Warehouse) -> DataFrame:
    """Stored column names against the documented sets, from file metadata only."""
    rows = []
    for name in DOCUMENTED_TABLES:
        actual = read_raw_columns(w.spark, w.src.tables_dir, name)
        documented = [f.name for f in SOURCES[name].fields]
        rows += [(name, col, issue) for col, issue in C.column_set_differences(actual, documented)]
    return w.spark.createDataFrame(rows, "table_name string, column_name string, issue string")


THRESHOLD_CHECKS = {
    "check_accepted_range": check_accepted_range,
    "check_at_least_one": check_at_least_one,
    "check_cardinality_equality": check_cardinality_equality,
    "check_equal_rowcount": check_equal_rowcount,
    "check_equality": check_equality,
    "check_expression_is_true": check_expression_is_true,
    "check_fewer_rows_than": check_fewer_rows_than,
    "check_mutually_exclusive_ranges": check_mutually_exclusive_ranges,
    "check_not_accepted_values": check_not_accepted_values,
    "check_not_constant": check_not_constant,
    "check_not_empty_string": check_not_empty_string,
    "check_not_null_proportion": check_not_null_proportion,
    "check_recency": check_recency,
    "check_relationships_where": check_relationships_where,
    "check_sequential_values": check_sequential_values,
    "check_unique_combination": check_unique_combination,
    "check_accepted_values": check_accepted_values,
    "check_columns_equal": check_columns_equal,
}


def shared_passes(w: Warehouse) -> dict[str, tuple[DataFrame, Column, tuple[str, ...]]]:
    """Checks whose violations are counted together: their table, the condition that violates them, and its groups.

    Each counts what the check of that name returns as rows.
    """
    plants, generation = w.src.plants, w.src.generation_fuel
    known = plants.select(F.col("plant_id_eia").alias("_known")).distinct()
    registered = generation.join(known, F.col("plant_id_eia") == F.col("_known"), "left")
    by_date = reduce(DataFrame.unionByName, [
        rows.select("report_date", F.lit(tag).alias("_feed"))
        for tag, rows in (("source", generation), ("staged", w.stage_generation), ("nuclear", w.src.generation_fuel_nuclear))])

    def rows_of(feed: str):
        return F.count_if(F.col("_feed") == feed)

    latitude, maturity, generated = F.col("latitude"), F.col("data_maturity"), F.col("net_generation_mwh")
    share = F.count("latitude") / F.count(F.lit(1))
    return {
        "check_accepted_range": (plants, (latitude < 17) | (latitude > 72), ()),
        "check_not_empty_string": (plants, F.trim("street_address") == "", ()),
        "check_not_null_proportion": (plants, (share < 0.95) | (share > 1), ("state",)),
        "check_expression_is_true": (
            registered, F.col("fuel_consumed_for_electricity_mmbtu") > F.col("fuel_consumed_mmbtu"), ()),
        "check_relationships_where": (registered, F.col("_known").isNull() & (F.col("report_date") >= "2010-01-01"), ()),
        "check_at_least_one": (generation, F.count("fuel_consumed_units") == 0, ("plant_id_eia",)),
        "check_not_constant": (generation, F.min(generated) == F.max(generated), ("plant_id_eia",)),
        "check_accepted_values": (generation, F.first(~maturity.isin("final", "provisional")), ("data_maturity",)),
        "check_not_accepted_values": (generation, F.first(maturity == "incremental_ytd"), ("data_maturity",)),
        "check_equal_rowcount": (by_date, rows_of("source") != rows_of("staged"), ("report_date",)),
        "check_fewer_rows_than": (
            by_date, (rows_of("nuclear") >= rows_of("source")) & (rows_of("source") > 0), ("report_date",)),
    }


def configured_checks(w: Warehouse, overrides: dict[str, dict] | None = None) -> list[C.CheckSpec]:
    """Every configured check with its severity and thresholds (defaults: error above 0)."""
    overrides, shared = overrides or {}, shared_passes(w)
    specs = []
    for name, fn in THRESHOLD_CHECKS.items():
        opts = overrides.get(name, {})
        limits = opts.get("severity", "error"), opts.get("error_if", 0), opts.get("warn_if", 0)
        if name in shared:
            table, violates, group_by = shared[name]
            specs.append(C.CheckSpec(name, (lambda df=table: df), *limits, violates, group_by))
        else:
            specs.append(C.CheckSpec(name, (lambda f=fn: f(w)), *limits))
    return specs


def declared_tests(w: Warehouse) -> list[C.CheckSpec]:
    """Declared unique / not-null column tests and the missing-months data test."""
    filled = [("plants", w.src.plants, ["plant_id_eia"]),
              ("forecasts", w.forecasts, ["pk"]),
              ("data_centers", w.data_centers, ["name"]),
              ("stage_generation", w.stage_generation, ["plant_id_eia", "report_date", "net_generation_mwh"]),
              ("stage_generation_nuclear", w.stage_generation_nuclear, ["plant_id_eia", "nuclear_unit_id"]),
              ("summary", w.monthly_generation_summary, ["report_date"])]
    return [
        *[C.CheckSpec(f"{name}_{column}_not_null", lambda df=df: df, violates=F.col(column).isNull())
          for name, df, columns in filled for column in columns],
        C.CheckSpec("plants_plant_id_eia_unique", lambda: C.unique(w.src.plants, "plant_id_eia")),
        C.CheckSpec("forecasts_pk_unique", lambda: C.unique(w.forecasts, "pk")),
        C.CheckSpec("no_missing_months", lambda: missing_months(w.monthly_generation_summary)),
    ]


def run_declared_tests(w: Warehouse) -> DataFrame:
    """(test_name, failures, status) with status 'fail' when any row fails."""
    status = C.run_checks(w.spark, declared_tests(w))
    return status.select("check_name", "failures",
                         F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status")
                         ).withColumnRenamed("check_name", "test_name")


def newest_year(generation: DataFrame, plants: DataFrame) -> DataFrame:
    """Generation rows of the twelve months up to the newest report, with ``_known`` where the register has the plant."""
    newest = generation.select(F.max("report_date")).scalar()
    known = plants.select("plant_id_eia").distinct().withColumn("_known", F.lit(True))
    return generation.filter(F.col("report_date") > F.add_months(newest, -12)).join(known, "plant_id_eia", "left")


def new_generation_checks() -> list[GateCheck]:
    """What new reports must meet before a rebuild, each count with its own row filter and limit."""
    final = F.col("data_maturity") == "final"
    return [
        GateCheck("reports_present", F.count(F.lit(1)), error_if="< 1"),
        GateCheck("months_present", F.size(F.collect_set(F.trunc("report_date", "month"))), error_if="< 12"),
        GateCheck("final_without_generation", F.count_if(final & F.col("net_generation_mwh").isNull()), error_if="> 0"),
        GateCheck("unknown_plants", F.count_if(F.col("_known").isNull()), error_if="> 0"),
        GateCheck("fuel_above_total", F.count_if(
            final & (F.col("fuel_consumed_for_electricity_mmbtu") > F.col("fuel_consumed_mmbtu"))), warn_if="> 0"),
    ]
