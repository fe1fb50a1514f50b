"""Runnable jobs: one function ``(spark, tables_dir) -> DataFrame`` per query.

Each job reads the input tables of ``tables_dir`` with their declared
schemas, composes the models it needs lazily and returns the result plan;
jobs that write tables keep their files under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.functions.columns import (empty_strings_to_null, safe_add, safe_divide,
                                          safe_subtract, surrogate_key)
from voltaframe.functions.text import slug, url_host, url_parameter, url_path
from voltaframe.operators import reshape
from voltaframe.operators.gates import land_through_gate
from voltaframe.operators.values import column_values_ranked, relations_by_pattern
from voltaframe.plans import capacity, datacenters, deliveries, forecasts, generators, histories, outlook, quality, resources, served
from voltaframe.plans.warehouse import Warehouse, build_warehouse as _build
from voltaframe.session import work_dir
from voltaframe.sources import listings, snapshots, workbook
from voltaframe.sources.feeds import FeedFolder
from voltaframe.sources.landing import TableStore
from voltaframe.sources.schemas import DATA_CENTER_SNAPSHOTS, SOURCES
from voltaframe.sources.tables import Sources

GEN_KEY = ["plant_id_eia", "report_date", "energy_source_code", "prime_mover_code"]
# Run time of a new data-center snapshot unless given.
DEFAULT_SNAPSHOT_TS = dt.datetime(2025, 9, 8)


# ---------------------------------------------------------------- models
def stage_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular generation rows with non-negative generation, plant attributes, calendar fields, fuel category and generator id."""
    return Warehouse(spark, tables_dir).stage_generation


def stage_generation_nuclear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nuclear unit rows staged like the regular feed, with a unit-based generator id."""
    return Warehouse(spark, tables_dir).stage_generation_nuclear


def combine_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both staged feeds stacked by column name with a source tag."""
    return Warehouse(spark, tables_dir).combine_generation


def fuel_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fuel, energy source, prime mover and category combination with its classes."""
    return Warehouse(spark, tables_dir).fuel_dimension


def plant_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered plant with its generation span, fuel list, fuel-count class and census region."""
    return Warehouse(spark, tables_dir).plant_dimension


def generation_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation per plant, month and fuel key with sums, weighted ratios, counts and shares."""
    return Warehouse(spark, tables_dir).generation_fact


def monthly_generation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per plant, place and fuel with counts, coordinates and heat rate."""
    return Warehouse(spark, tables_dir).monthly_generation_summary


def actual_vs_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Focus-area actual generation per month beside each forecast vintage."""
    return Warehouse(spark, tables_dir).actual_vs_forecast


def data_center_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-snapshot data centers numbered 1..n by name and address."""
    return Warehouse(spark, tables_dir).data_center_dimension


def build_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None,
                    fail_on_test: bool = False) -> DataFrame:
    """Build all models into a landed store, then run the declared tests on the built tables.

    The test results are landed as ``declared_tests`` next to the models;
    with ``fail_on_test`` a failing test fails the build.
    """
    store = TableStore(spark, root or work_dir(spark, "warehouse"))
    counts, built = _build(spark, tables_dir, store)
    tests = store.replace("declared_tests", quality.run_declared_tests(built))
    if fail_on_test and not tests.filter(F.col("status") == "fail").isEmpty():
        raise RuntimeError("declared tests failed after the warehouse build")
    return store.replace("model_counts", counts)


# ---------------------------------------------------------------- landing
def land_sources(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the landed plant and generation tables with the sources, whole and atomically."""
    store = TableStore(spark, root or work_dir(spark, "landing"))
    src = Sources(spark, tables_dir)
    parts = []
    for name in ("plants", "generation_fuel", "generation_fuel_nuclear"):
        landed = store.replace(name, src.table(name))
        parts.append(landed.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _land_forecasts(spark: SparkSession, tables_dir: str, root: str | None) -> TableStore:
    """Replace the landed forecast table and its quarantine table side by side."""
    from voltaframe.operators import checks
    wh = Warehouse(spark, tables_dir)
    store = TableStore(spark, root or work_dir(spark, "forecast-landing"))
    store.replace("forecast_rejects", wh.forecast_rejects)
    landed = store.replace("forecasts", wh.forecasts)
    # declared checks of the landed key
    if not (checks.unique(landed, "pk").isEmpty() and checks.not_null(landed, "pk").isEmpty()):
        raise RuntimeError("landed forecast keys are not unique and non-NULL")
    return store


def ingest_load_forecasts(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """The landed forecast table: gated tabs, validated rows, first row per key."""
    return _land_forecasts(spark, tables_dir, root).read("forecasts")


def forecast_ingest_rejects(spark: SparkSession, tables_dir: str,
                            root: str | None = None) -> DataFrame:
    """Every workbook row the forecast landing does not keep, with its reason."""
    return _land_forecasts(spark, tables_dir, root).read("forecast_rejects")


def resume_forecast_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Add the forecast rows that the table landed under ``root`` lacks; rows already there never change.

    A landing that stopped part-way is completed this way.  Running it again
    appends nothing.
    """
    src = Sources(spark, tables_dir)
    store = TableStore(spark, root or work_dir(spark, "forecast-landing"))
    rows, _ = workbook.ingest_forecasts(src.forecast_rows, src.forecast_sheets)
    if store.exists("forecasts"):
        rows = workbook.append_absent_keys(store.read("forecasts"), rows)
        if rows.isEmpty():
            return store.read("forecasts")
    return store.append("forecasts", rows)


# ---------------------------------------------------------------- data centers
def _data_center_store(spark: SparkSession, root: str | None, purpose: str) -> TableStore:
    return TableStore(spark, root or work_dir(spark, purpose))


def extract_data_centers(spark: SparkSession, tables_dir: str,
                         root: str | None = None) -> DataFrame:
    """Named data-center cards from the latest fetch of each listing page (first ten pages),
    landed as the data-center table (full replace)."""
    store = _data_center_store(spark, root, "dc-extract")
    return store.replace("data_centers",
                         listings.extract_cards(Sources(spark, tables_dir).listing_pages))


def _geocoded(src: Sources) -> DataFrame:
    return datacenters.geocode(listings.extract_cards(src.listing_pages), src.geocode_candidates)


def geocode_data_centers(spark: SparkSession, tables_dir: str, root: str | None = None,
                         ts: dt.datetime | None = None) -> DataFrame:
    """Extracted data centers with coordinates of the best US gazetteer candidate.

    The landed table gets coordinate columns if it lacks them, is updated in
    place of the old version, and is snapshotted after the update.
    """
    src = Sources(spark, tables_dir)
    root = root or work_dir(spark, "dc-geocode")
    store = _data_center_store(spark, root, "dc-geocode")
    loaded = store.replace("data_centers", listings.extract_cards(src.listing_pages))
    geocoded = store.replace("data_centers",
                             datacenters.geocode(loaded, src.geocode_candidates))
    snapshots.append_snapshot(geocoded.select("name", "address", "latitude", "longitude"),
                              f"{root}/snapshots", ts or DEFAULT_SNAPSHOT_TS)
    return geocoded


def restore_data_centers(spark: SparkSession, tables_dir: str,
                         root: str | None = None) -> DataFrame:
    """The data-center table replaced by the newest snapshot; unchanged when there is none."""
    store = _data_center_store(spark, root, "dc-restore")
    found = snapshots.restore_into(store, "data_centers",
                                   Sources(spark, tables_dir).data_center_snapshots)
    if not found and not store.exists("data_centers"):
        return spark.createDataFrame([], "name string, address string, latitude double, "
                                         "longitude double")
    return store.read("data_centers")


def snapshot_data_centers(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                          ts: dt.datetime = DEFAULT_SNAPSHOT_TS) -> DataFrame:
    """Append the geocoded data-center table, if it holds rows, to the snapshot store; returns all snapshots."""
    store_path = store_path or work_dir(spark, "dc-snapshots")
    current = _geocoded(Sources(spark, tables_dir)).select("name", "address", "latitude", "longitude")
    if not snapshots.append_snapshot(current, store_path, ts) and not TableStore(spark, store_path).folders(store_path):
        return spark.createDataFrame([], DATA_CENTER_SNAPSHOTS)
    return snapshots.read_store(spark, store_path, DATA_CENTER_SNAPSHOTS)


def refresh_data_centers(spark: SparkSession, tables_dir: str,
                         ts: dt.datetime = DEFAULT_SNAPSHOT_TS,
                         root: str | None = None) -> DataFrame:
    """Extract, fall back to the newest snapshot when empty, geocode, snapshot."""
    src = Sources(spark, tables_dir)
    root = root or work_dir(spark, "dc-refresh")
    store = TableStore(spark, root)
    extracted = listings.extract_cards(src.listing_pages).select("name", "address")
    if extracted.isEmpty():
        extracted = snapshots.newest_snapshot(src.data_center_snapshots).select("name", "address")
        if extracted.isEmpty():
            raise RuntimeError("no data centers extracted and no snapshot to restore")
    loaded = store.replace("data_centers", extracted)
    snapshots.append_snapshot(datacenters.add_coordinate_columns(loaded), f"{root}/snapshots", ts)
    geocoded = store.replace("data_centers", datacenters.geocode(loaded, src.geocode_candidates))
    snapshots.append_snapshot(geocoded, f"{root}/snapshots", ts + dt.timedelta(seconds=1))
    return geocoded


def data_centers_with_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located data centers for the map layer."""
    return datacenters.with_coordinates(Warehouse(spark, tables_dir).data_center_dimension)


def nearest_plant_per_data_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest located plant per data center and its distance in miles."""
    w = Warehouse(spark, tables_dir)
    return datacenters.nearest_plant(w.data_center_dimension, w.src.plants)


def data_center_plant_pairs_within_radius(spark: SparkSession, tables_dir: str,
                                          radius_miles: float = 25.0) -> DataFrame:
    """Data-center and plant pairs within a great-circle radius."""
    w = Warehouse(spark, tables_dir)
    return datacenters.plant_pairs_within(w.data_center_dimension, w.src.plants,
                                          radius_miles)


# ---------------------------------------------------------------- served
def generation_by_census_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly generation and plant count per census region and fuel category."""
    return served.generation_by_census_region(
        Warehouse(spark, tables_dir).monthly_generation_summary)


def plant_primary_fuel_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plant's largest fuel by positive generation, with its source type and share."""
    w = Warehouse(spark, tables_dir)
    return served.primary_fuel_by_plant(w.generation_core, w.fuel_dimension)


def data_center_nearby_generation(spark: SparkSession, tables_dir: str,
                                  radius_miles: float = 25.0,
                                  since: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Plants within the radius of each located data center and their recent generation."""
    w = Warehouse(spark, tables_dir)
    return datacenters.nearby_generation(w.data_center_dimension, w.src.plants,
                                         w.generation_core, radius_miles, since)


def plants_in_box_primary_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants in the state box with total generation and primary fuel type."""
    w = Warehouse(spark, tables_dir)
    return served.plants_in_box_primary_fuel(w.src.plants, w.generation_core,
                                             w.fuel_dimension)


def national_monthly_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly generation by fuel category, ISO dates."""
    return served.monthly_mix(Warehouse(spark, tables_dir).monthly_generation_summary)


def state_monthly_mix(spark: SparkSession, tables_dir: str, state: str = "IL") -> DataFrame:
    """One state's monthly generation by fuel category, ISO dates."""
    return served.monthly_mix(Warehouse(spark, tables_dir).monthly_generation_summary, state)


def actual_vs_forecast_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actual-versus-forecast table with ISO dates and NaN as NULL."""
    return forecasts.serve_actual_vs_forecast(Warehouse(spark, tables_dir).actual_vs_forecast)


def forecast_mase_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MASE of each vintage against a previous-month benchmark."""
    return forecasts.mase_by_vintage(Warehouse(spark, tables_dir).actual_vs_forecast, 1)


def seasonal_mase_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MASE of each vintage against a same-month-last-year benchmark."""
    return forecasts.mase_by_vintage(Warehouse(spark, tables_dir).actual_vs_forecast, 12)


def forecast_error_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute percentage error of each vintage by years ahead of publication."""
    return forecasts.error_by_horizon(Warehouse(spark, tables_dir).actual_vs_forecast)


def forecast_trend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trends of actuals and the latest vintage with fitted values."""
    return forecasts.trend_lines(Warehouse(spark, tables_dir).actual_vs_forecast)


def state_rollup_last_12_months(spark: SparkSession, tables_dir: str,
                                as_of: dt.date = served.DEFAULT_AS_OF) -> DataFrame:
    """Per-state generation, mean heat rate and plant count over twelve months."""
    return served.state_rollup(Warehouse(spark, tables_dir).monthly_generation_summary, as_of)


def fuel_mix_since_2020(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly generation and fuel burned by fuel category from 2020 on."""
    return served.fuel_mix_since(Warehouse(spark, tables_dir).monthly_generation_summary)


def plant_efficiency_ranking(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = served.DEFAULT_AS_OF) -> DataFrame:
    """The fifty plant, state and fuel groups with the lowest mean heat rate."""
    return served.efficiency_ranking(Warehouse(spark, tables_dir).monthly_generation_summary,
                                     as_of)


def export_json_records(spark: SparkSession, tables_dir: str,
                        out_root: str | None = None) -> DataFrame:
    """Write the national monthly mix as JSON lines (null fields kept) and read the records back.

    Exporting to the same folder again replaces the records for everyone who
    reads them through ``FeedFolder(spark, out_root).read``.
    """
    feeds = FeedFolder(spark, out_root or work_dir(spark, "json-export"))
    feeds.publish({"us-monthly-generation": national_monthly_mix(spark, tables_dir)})
    return feeds.read("us-monthly-generation")


def publish_dashboard_feeds(spark: SparkSession, tables_dir: str, root: str | None = None,
                            warehouse_root: str | None = None) -> DataFrame:
    """Publish all dashboard feeds as JSON records from one state of the warehouse; returns their record counts.

    The feeds come from the warehouse built in ``warehouse_root``.  Without one,
    the models they share are landed first, so no feed sees other input than the rest.
    """
    root = root or work_dir(spark, "dashboard-feeds")
    if warehouse_root:
        w = Warehouse.over_store(spark, tables_dir, TableStore(spark, warehouse_root))
    else:
        w, models = Warehouse(spark, tables_dir), TableStore(spark, f"{root}/models")
        for name in ("combine_generation", "monthly_generation_summary", "actual_vs_forecast"):
            w.land(models, name)
    return FeedFolder(spark, root).publish(served.dashboard_feeds(w))


def plant_operating_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken periods in which each plant generated power: openings, outages and closures."""
    return histories.plant_operating_periods(Warehouse(spark, tables_dir).plant_months)


def data_center_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each data center appeared in the saved snapshots, vanished, and returned."""
    return histories.data_center_history(Sources(spark, tables_dir).data_center_snapshots)


def load_forecast_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly energy and peak load of every zone and vintage, with growth and revision."""
    return forecasts.load_outlook(Warehouse(spark, tables_dir).forecasts)


def supply_margin_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast peak load of the focus zone against the capacity installed in its service area."""
    w = Warehouse(spark, tables_dir)
    return capacity.supply_margin_outlook(forecasts.load_outlook(w.forecasts), w.src.plants, w.src.plant_capacity)


def plant_capacity_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly generation of each plant as a share of what its capacity could produce."""
    w = Warehouse(spark, tables_dir)
    return capacity.plant_capacity_factors(w.plant_months, w.src.plant_capacity)


def data_center_load_pockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of neighbouring data centers with the plant capacity around each, every plant counted once."""
    w = Warehouse(spark, tables_dir)
    return capacity.load_pockets(w.data_centers, w.src.plants, w.src.plant_capacity)


def state_carbon_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly generation of each state by carbon intensity and dispatchability."""
    return capacity.carbon_mix_by_year(Warehouse(spark, tables_dir).combine_generation)


def forecast_state_generation(spark: SparkSession, tables_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Monthly generation per state and fuel category for the twelve months after ``cutoff``."""
    return outlook.forecast_generation(Warehouse(spark, tables_dir).combine_generation, cutoff)


def complete_recent_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected full generation of months whose reports are still coming in, per energy source."""
    return deliveries.complete_recent_months(Sources(spark, tables_dir).generation_deliveries)


def apply_generation_deliveries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring stored monthly state totals up to the newest delivery; returns the log of all revisions."""
    src = Sources(spark, tables_dir)
    return deliveries.apply_deliveries(src.generation_deliveries, src.plants,
                                       TableStore(spark, root or work_dir(spark, "deliveries")))


def heat_rate_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of fact heat rates in equal-width buckets."""
    return served.heat_rate_histogram(Warehouse(spark, tables_dir).generation_core)


def unmatched_fuel_keys_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose fuel key is NULL or missing from the fuel dimension."""
    w = Warehouse(spark, tables_dir)
    return served.unmatched_fuel_keys(w.generation_core, w.fuel_dimension)


def pivot_fuel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state row counts, one column per fuel category."""
    return served.fuel_counts_by_state(Warehouse(spark, tables_dir).combine_generation)


def unpivot_fact_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's five summed measures as long (measure, value) rows."""
    return served.fact_measures_long(Warehouse(spark, tables_dir).generation_core)


def fuel_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel categories by row count, most frequent first."""
    return column_values_ranked(Warehouse(spark, tables_dir).combine_generation, "fuel_category")


def latest_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest report date of the generation source, or 1900-01-01."""
    return served.latest_date(Sources(spark, tables_dir).generation_fuel)


def approx_generator_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct generator ids per state and month."""
    return served.approx_generators(Warehouse(spark, tables_dir).stage_generation)


def rolling_generator_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """About how many different generators reported per state in the twelve months up to each month.

    The reports are read once, into sketches per state and month that stay
    under ``root``; this and any other period is counted from those.
    """
    store = TableStore(spark, root or work_dir(spark, "generator-sketches"))
    return generators.rolling_generators(
        store.replace("generator_sketches", generators.generator_sketches(Warehouse(spark, tables_dir).stage_generation)))


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month starts over the generation reporting span."""
    return served.month_spine(Sources(spark, tables_dir).generation_fuel)


def missing_months_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly dates between the first and last summary month with no rows."""
    return served.missing_months(Warehouse(spark, tables_dir).monthly_generation_summary)


# ---------------------------------------------------------------- row-level helpers
def generation_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 key of plant, month, energy source and prime mover per row."""
    gen = Sources(spark, tables_dir).generation_fuel
    return gen.select(*GEN_KEY, surrogate_key(GEN_KEY).alias("generation_key"))


def safe_generation_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-safe fuel difference and sum, zero-safe fuel per generation."""
    gen = Sources(spark, tables_dir).generation_fuel
    return gen.select(
        *GEN_KEY,
        safe_subtract(["fuel_consumed_mmbtu", "fuel_consumed_for_electricity_mmbtu"])
        .alias("non_electric_fuel_mmbtu"),
        safe_add(["fuel_consumed_units", "fuel_consumed_for_electricity_units"])
        .alias("total_fuel_units"),
        safe_divide("fuel_consumed_for_electricity_mmbtu", "net_generation_mwh")
        .alias("mmbtu_per_mwh"))


def listing_url_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and query parameters of every listing page URL."""
    pages = Sources(spark, tables_dir).listing_pages
    u = F.col("url")
    return pages.select("page_id", url_host(u).alias("url_host"), url_path(u).alias("url_path"),
                        url_parameter(u, "page").alias("page_param"),
                        url_parameter(u, "source").alias("source_param"))


def plant_name_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier-safe slug of every plant name."""
    plants = Sources(spark, tables_dir).plants
    return plants.select("plant_id_eia", slug(F.col("plant_name_eia")).alias("slug"))


def star_plant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant register columns except the coordinates, prefixed."""
    return reshape.star(Sources(spark, tables_dir).plants, ["LATITUDE", "Longitude"], "plant_")


def blank_strings_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant register with empty strings as NULL."""
    return empty_strings_to_null(Sources(spark, tables_dir).plants)


def dedupe_generation_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per plant, month, source and mover: final first, then larger generation."""
    gen = Sources(spark, tables_dir).generation_fuel
    prefer = [F.coalesce(F.col("data_maturity") == "final", F.lit(False)),
              F.col("net_generation_mwh")]
    return reshape.deduplicate(gen, GEN_KEY, prefer)


def union_generation_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both generation sources aligned by name with a source column."""
    src = Sources(spark, tables_dir)
    return reshape.union_relations([("generation_fuel", src.generation_fuel),
                                    ("generation_fuel_nuclear", src.generation_fuel_nuclear)])


def union_tables_by_pattern(spark: SparkSession, tables_dir: str,
                            pattern: str = "generation%") -> DataFrame:
    """Register the input tables as views, find those matching ``pattern`` and union them."""
    src = Sources(spark, tables_dir)
    registered = src.register_views(quality.DOCUMENTED_TABLES)
    names = relations_by_pattern(spark, pattern, among=registered)
    if not names:
        raise ValueError(f"no input table matches {pattern!r}")
    return reshape.union_relations([(n, spark.table(n)) for n in names])


# ---------------------------------------------------------------- resources
def simplify_resource_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One upper-case key word per capacity-resource unit name."""
    return resources.simplify_resource_names(Sources(spark, tables_dir).resource_units)


def resource_names_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct simplified focus-zone names per year by first appearance."""
    return resources.names_by_year(
        resources.simplify_resource_names(Sources(spark, tables_dir).resource_units))


def resource_name_set(spark: SparkSession, tables_dir: str, year: int = 2025,
                      root: str | None = None) -> DataFrame:
    """Short names of one list year, inserted into a name table that ignores known names."""
    names = resources.name_set(Sources(spark, tables_dir).resource_units, year)
    store = TableStore(spark, root or work_dir(spark, "resource-names"))
    if not store.exists("plant_names"):
        store.replace("plant_names", names.limit(0))
    new = names.join(store.read("plant_names"), "plant_name", "left_anti")
    if not new.isEmpty():
        store.append("plant_names", new)
    return store.read("plant_names")


def resource_plant_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similarly named plant of the focus state for each capacity-resource name and list year."""
    src = Sources(spark, tables_dir)
    return resources.plant_crosswalk(src.resource_units, src.plants)


def actual_vs_forecast_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actuals of focus-state plants fuzzily matching that year's resource names, beside forecasts."""
    w = Warehouse(spark, tables_dir)
    simplified = resources.simplify_resource_names(w.src.resource_units)
    return forecasts.actual_vs_forecast_by_name(w.monthly_generation_summary, w.forecasts,
                                                simplified)


# ---------------------------------------------------------------- checks
def _check(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(Warehouse(spark, tables_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


check_accepted_range = _check(quality.check_accepted_range)
check_accepted_values = _check(quality.check_accepted_values)
check_at_least_one = _check(quality.check_at_least_one)
check_cardinality_equality = _check(quality.check_cardinality_equality)
check_columns_equal = _check(quality.check_columns_equal)
check_equal_rowcount = _check(quality.check_equal_rowcount)
check_equality = _check(quality.check_equality)
check_expression_is_true = _check(quality.check_expression_is_true)
check_fewer_rows_than = _check(quality.check_fewer_rows_than)
check_mutually_exclusive_ranges = _check(quality.check_mutually_exclusive_ranges)
check_not_accepted_values = _check(quality.check_not_accepted_values)
check_not_constant = _check(quality.check_not_constant)
check_not_empty_string = _check(quality.check_not_empty_string)
check_not_null_proportion = _check(quality.check_not_null_proportion)
check_recency = _check(quality.check_recency)
check_relationships_where = _check(quality.check_relationships_where)
check_sequential_values = _check(quality.check_sequential_values)
check_unique_combination = _check(quality.check_unique_combination)
check_table_columns = _check(quality.check_table_columns)


def run_checks_with_thresholds(spark: SparkSession, tables_dir: str,
                               overrides: dict[str, dict] | None = None,
                               out_dir: str | None = None, fail: bool = False) -> DataFrame:
    """Status of every configured check; written as a table, optionally failing on an error."""
    from voltaframe.operators.checks import run_checks
    w = Warehouse(spark, tables_dir)
    status = run_checks(spark, quality.configured_checks(w, overrides))
    out_dir = out_dir or work_dir(spark, "check-status")
    status.write.mode("errorifexists").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    if fail and not written.filter(F.col("status") == "error").isEmpty():
        raise RuntimeError("data checks failed with status error")
    return written


def gate_new_generation(spark: SparkSession, tables_dir: str, root: str | None = None, fail: bool = False) -> DataFrame:
    """Check the newest year of generation reports while landing it; with ``fail``, errors stop the run.

    The status table is written before the run fails, and the rows that were
    checked are landed as ``new_generation`` beside it.
    """
    src = Sources(spark, tables_dir)
    store = TableStore(spark, root or work_dir(spark, "generation-gate"))
    status = land_through_gate(store, "new_generation", quality.newest_year(src.generation_fuel, src.plants),
                               quality.new_generation_checks())
    if fail and not status.filter(F.col("status") == "error").isEmpty():
        raise RuntimeError("new generation reports failed their checks")
    return status


def run_declared_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing-row counts of the declared column tests and the missing-months test."""
    return quality.run_declared_tests(Warehouse(spark, tables_dir))



# ---------------------------------------------------------------- streaming
def stream_generation_fact_totals(spark: SparkSession, tables_dir: str,
                                  root: str | None = None) -> DataFrame:
    """Stream the generation rows into per-plant monthly totals kept current by key."""
    from voltaframe.streaming import generation as sg
    from voltaframe.streaming.sources import read_stream
    root = root or work_dir(spark, "stream-plant-totals")
    store = TableStore(spark, root)
    return sg.run_plant_month_totals(read_stream(spark, tables_dir, "generation_fuel"), store,
                                     f"{root}/_progress")


def stream_recency_by_state(spark: SparkSession, tables_dir: str,
                            root: str | None = None) -> DataFrame:
    """Stream the generation rows and keep the latest reported month per plant state."""
    from voltaframe.streaming import generation as sg
    from voltaframe.streaming.sources import read_stream
    root = root or work_dir(spark, "stream-recency")
    store = TableStore(spark, root)
    return sg.run_latest_by_state(read_stream(spark, tables_dir, "generation_fuel"),
                                  Sources(spark, tables_dir).plants, store, f"{root}/_progress")


def stream_monthly_totals_with_watermark(spark: SparkSession, tables_dir: str,
                                         lateness: str = "62 days",
                                         root: str | None = None) -> DataFrame:
    """Stream monthly totals that close after ``lateness`` and drop later reports."""
    from voltaframe.streaming import generation as sg
    from voltaframe.streaming.sources import read_stream
    root = root or work_dir(spark, "stream-watermark")
    sg.run_monthly_totals_with_watermark(read_stream(spark, tables_dir, "generation_fuel"),
                                         f"{root}/totals", f"{root}/_progress", lateness)
    return (spark.read.schema("net_generation_mwh double, record_count bigint, report_month date")
            .parquet(f"{root}/totals").select("report_month", "net_generation_mwh", "record_count"))


def stream_forecast_upsert(spark: SparkSession, tables_dir: str,
                           root: str | None = None) -> DataFrame:
    """Stream workbook rows into the forecast table, first row per key by position."""
    from voltaframe.streaming.forecasts import run_forecast_upsert
    from voltaframe.streaming.sources import read_stream
    root = root or work_dir(spark, "stream-forecasts")
    store = TableStore(spark, root)
    return run_forecast_upsert(read_stream(spark, tables_dir, "forecast_rows"),
                               Sources(spark, tables_dir).forecast_sheets, store,
                               f"{root}/_progress")
