"""Classification maps of fuels, prime movers, plants and states.

The value lists below are data: they must stay exactly as stated so results
match the documented classes.  Each map is a ``when`` chain evaluated inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fuel type code -> fuel category of regular generation rows (anything else: Unknown).
FUEL_CATEGORY = {
    "coal": "Coal", "gas": "Natural Gas", "nuclear": "Nuclear", "oil": "Oil",
    "hydro": "Hydro", "wind": "Wind", "solar": "Solar", "geothermal": "Geothermal",
    "waste": "Biomass", "other": "Other",
}
# Fuel type code -> fuel category of nuclear unit rows (anything else: Unknown).
NUCLEAR_FUEL_CATEGORY = {"nuclear": "Nuclear", "oil": "Oil"}
# All fuel categories in their documented order, used as pivot values.
FUEL_CATEGORIES = ["Coal", "Natural Gas", "Nuclear", "Oil", "Hydro", "Wind", "Solar",
                   "Geothermal", "Biomass", "Other", "Unknown"]

# Fuel type code groups for the fuel dimension.
FOSSIL = ["coal", "gas", "oil"]
RENEWABLE = ["wind", "solar", "hydro", "waste"]
# Carbon intensity classes.
MEDIUM_CARBON = ["gas", "oil"]
LOW_CARBON = ["wind", "solar", "hydro", "nuclear"]
# Dispatchability classes.
VARIABLE = ["wind", "solar"]
DISPATCHABLE = ["coal", "gas", "oil", "nuclear"]
# Prime mover code -> description (anything else: Other/Unknown).
PRIME_MOVER = {
    "ST": "Steam Turbine", "GT": "Gas Turbine", "IC": "Internal Combustion",
    "CC": "Combined Cycle", "WT": "Wind Turbine", "PV": "Photovoltaic", "HY": "Hydroelectric",
}

# Census regions by two-letter state code (anything else, NULL included: Other).
CENSUS_REGIONS = {
    "New England": ["ME", "NH", "VT", "MA", "RI", "CT"],
    "Mid-Atlantic": ["NY", "NJ", "PA"],
    "Midwest": ["OH", "MI", "IN", "WI", "IL", "MN", "IA", "MO", "ND", "SD", "NE", "KS"],
    "South": ["DE", "MD", "DC", "VA", "WV", "KY", "TN", "NC", "SC", "GA", "FL", "AL", "MS",
              "AR", "LA"],
    "West": ["MT", "ID", "WY", "CO", "NM", "AZ", "UT", "NV", "WA", "OR", "CA", "AK", "HI"],
}


def map_values(col: Column, mapping: dict[str, str], default: str) -> Column:
    """Exact-match lookup as a ``when`` chain; unmatched and NULL give ``default``."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when(col == key, value) if expr is None else expr.when(col == key, value))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def fuel_category(code: Column) -> Column:
    return map_values(code, FUEL_CATEGORY, "Unknown")


def nuclear_fuel_category(code: Column) -> Column:
    return map_values(code, NUCLEAR_FUEL_CATEGORY, "Unknown")


def fuel_source_type(code: Column) -> Column:
    return (F.when(code.isin(FOSSIL), "Fossil")
            .when(code.isin(RENEWABLE), "Renewable")
            .when(code == "nuclear", "Nuclear")
            .otherwise("Other"))


def carbon_intensity(code: Column) -> Column:
    return (F.when(code == "coal", "High Carbon")
            .when(code.isin(MEDIUM_CARBON), "Medium Carbon")
            .when(code.isin(LOW_CARBON), "Low/Zero Carbon")
            .when(code == "waste", "Carbon Neutral")
            .otherwise("Unknown Carbon"))


def dispatchability(code: Column) -> Column:
    return (F.when(code.isin(VARIABLE), "Variable")
            .when(code == "hydro", "Semi-Dispatchable")
            .when(code.isin(DISPATCHABLE), "Dispatchable")
            .otherwise("Unknown"))


def prime_mover_description(code: Column) -> Column:
    return map_values(code, PRIME_MOVER, "Other/Unknown")


def fuel_count_class(count: Column) -> Column:
    return (F.when(count > 3, "Multi-Fuel")
            .when(count == 1, "Single-Fuel")
            .when(count.isin(2, 3), "Dual/Triple-Fuel")
            .otherwise("No Generation Data"))


def census_region(state: Column) -> Column:
    expr = None
    for region, states in CENSUS_REGIONS.items():
        expr = (F.when(state.isin(states), region) if expr is None
                else expr.when(state.isin(states), region))
    return expr.otherwise("Other")
