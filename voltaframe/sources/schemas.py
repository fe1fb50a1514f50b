"""Declared schemas of the input tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DT, I, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.DateType(),
                      T.IntegerType(), T.TimestampNTZType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GENERATION_MEASURES = (
    "net_generation_mwh", "fuel_consumed_mmbtu", "fuel_consumed_for_electricity_mmbtu",
    "fuel_consumed_units", "fuel_consumed_for_electricity_units", "fuel_mmbtu_per_unit",
)

PLANTS = _struct(
    ("plant_id_eia", L), ("plant_name_eia", S), ("city", S), ("county", S), ("state", S),
    ("street_address", S), ("zip_code", S), ("timezone", S), ("latitude", D), ("longitude", D),
)

_GEN_CODES = (("energy_source_code", S), ("fuel_type_code_pudl", S), ("fuel_type_code_agg", S),
              ("prime_mover_code", S), ("data_maturity", S))

GENERATION_FUEL = _struct(
    ("plant_id_eia", L), ("report_date", DT), *_GEN_CODES,
    *[(m, D) for m in GENERATION_MEASURES],
)

GENERATION_FUEL_NUCLEAR = _struct(
    ("plant_id_eia", L), ("report_date", DT), ("nuclear_unit_id", S), *_GEN_CODES,
    *[(m, D) for m in GENERATION_MEASURES],
)

FORECAST_SHEETS = _struct(
    ("file_name", S), ("sheet_name", S), ("header", T.ArrayType(S)), ("modified_at", TS),
)

FORECAST_ROWS = _struct(
    ("file_name", S), ("sheet_name", S), ("row_number", L), ("zone_name", S), ("year", S),
    ("month", S), ("peak_mw", S), ("energy_gwh", S),
)

LISTING_PAGES = _struct(
    ("page_id", L), ("url", S), ("page_num", I), ("fetched_at", TS), ("html", S),
)

DATA_CENTER_SNAPSHOTS = _struct(
    ("snapshot_ts", TS), ("name", S), ("address", S), ("latitude", D), ("longitude", D),
)

GEOCODE_CANDIDATES = _struct(
    ("query", S), ("candidate_rank", I), ("latitude", D), ("longitude", D),
    ("country_code", S), ("display_name", S),
)

RESOURCE_UNITS = _struct(
    ("file_year", I), ("zone_name", S), ("row_number", L), ("unit_name", S),
)

PLANT_CAPACITY = _struct(("plant_id_eia", L), ("report_year", I), ("nameplate_capacity_mw", D))

GENERATION_DELIVERIES = _struct(
    ("report_id", L), ("delivered_on", DT), ("plant_id_eia", L), ("report_date", DT),
    ("energy_source_code", S), ("prime_mover_code", S), ("net_generation_mwh", D),
)

SOURCES: dict[str, T.StructType] = {
    "plants": PLANTS,
    "generation_fuel": GENERATION_FUEL,
    "generation_fuel_nuclear": GENERATION_FUEL_NUCLEAR,
    "forecast_sheets": FORECAST_SHEETS,
    "forecast_rows": FORECAST_ROWS,
    "listing_pages": LISTING_PAGES,
    "data_center_snapshots": DATA_CENTER_SNAPSHOTS,
    "geocode_candidates": GEOCODE_CANDIDATES,
    "resource_units": RESOURCE_UNITS,
    "plant_capacity": PLANT_CAPACITY,
    "generation_deliveries": GENERATION_DELIVERIES,
}
