"""The warehouse model graph over one folder of input tables.

``Warehouse`` composes every model lazily from the declared-schema sources
(each model is a DataFrame plan built once per instance), and
:func:`build_warehouse` materialises them in dependency order: staging as
views, the combined table and the marts as landed tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.plans import datacenters, forecasts, marts, staging
from voltaframe.sources import snapshots, workbook
from voltaframe.sources.landing import TableStore
from voltaframe.sources.tables import Sources


class Warehouse:
    """Lazy model graph: each property is the DataFrame of one model."""

    def __init__(self, spark: SparkSession, tables_dir: str, sources: Sources | None = None):
        self.spark = spark
        self.src = sources or Sources(spark, tables_dir)

    @classmethod
    def over_store(cls, spark: SparkSession, tables_dir: str, store: TableStore) -> "Warehouse":
        """A graph whose models are read from a built store; a missing one is an error.

        Served queries then read the landed marts instead of recomputing the
        combined feed for every query.
        """
        wh = cls(spark, tables_dir)
        for name in ("combine_generation", "fuel_dimension", "plant_dimension",
                     "generation_fact", "monthly_generation_summary", "actual_vs_forecast",
                     "data_center_dimension"):
            model = getattr(cls(spark, tables_dir), name)
            wh.__dict__[name] = store.read(name).select(*model.columns)
        wh.__dict__["generation_core"] = wh.generation_fact.select(*marts.CORE_COLUMNS)
        wh.__dict__["_forecast_ingest"] = (store.read("forecasts"),
                                           cls(spark, tables_dir).forecast_rejects)
        return wh

    def land(self, store: TableStore, name: str) -> None:
        """Store one model; the models and queries that follow read the stored copy."""
        model = getattr(self, name)
        self.__dict__[name] = store.replace(name, model).select(*model.columns)

    # staging and intermediate
    @cached_property
    def stage_generation(self) -> DataFrame:
        return staging.stage_regular(self.src.generation_fuel, self.src.plants)

    @cached_property
    def stage_generation_nuclear(self) -> DataFrame:
        return staging.stage_nuclear(self.src.generation_fuel_nuclear, self.src.plants)

    @cached_property
    def combine_generation(self) -> DataFrame:
        return staging.combine(self.stage_generation, self.stage_generation_nuclear)

    @cached_property
    def plant_months(self) -> DataFrame:
        return staging.plant_months(self.src.generation_fuel, self.src.generation_fuel_nuclear)

    # marts
    @cached_property
    def fuel_dimension(self) -> DataFrame:
        return marts.fuel_dimension(self.combine_generation)

    @cached_property
    def plant_dimension(self) -> DataFrame:
        return marts.plant_dimension(self.src.plants, self.combine_generation)

    @cached_property
    def generation_core(self) -> DataFrame:
        """The fact without its shares of plant and state, for queries that don't use them."""
        return marts.generation_core(self.combine_generation).select(*marts.CORE_COLUMNS)

    @cached_property
    def generation_fact(self) -> DataFrame:
        return marts.generation_fact(self.combine_generation)

    @cached_property
    def monthly_generation_summary(self) -> DataFrame:
        return marts.monthly_generation_summary(self.combine_generation)

    # forecasts
    @cached_property
    def _forecast_ingest(self) -> tuple[DataFrame, DataFrame]:
        return workbook.ingest_forecasts(self.src.forecast_rows, self.src.forecast_sheets)

    @property
    def forecasts(self) -> DataFrame:
        return self._forecast_ingest[0]

    @property
    def forecast_rejects(self) -> DataFrame:
        return self._forecast_ingest[1]

    @cached_property
    def actual_vs_forecast(self) -> DataFrame:
        return forecasts.actual_vs_forecast(self.monthly_generation_summary, self.forecasts)

    # data centers
    @cached_property
    def data_centers(self) -> DataFrame:
        """The data-center table restored from the newest snapshot."""
        return snapshots.newest_snapshot(self.src.data_center_snapshots)

    @cached_property
    def data_center_dimension(self) -> DataFrame:
        return datacenters.data_center_dimension(self.data_centers)


def create_staging_views(wh: Warehouse, store: TableStore, database: str) -> None:
    """Define both staging models as catalogue views over the stored combined table."""
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, source in VIEW_MODELS.items():
        wh.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {', '.join(getattr(wh, name).columns)} "
                     f"FROM parquet.`{store.folder('combine_generation')}` WHERE generation_source = '{source}'")


MODEL_ORDER = [
    "stage_generation", "stage_generation_nuclear", "combine_generation", "fuel_dimension",
    "plant_dimension", "generation_fact", "monthly_generation_summary", "actual_vs_forecast",
    "data_center_dimension",
]
#: Models kept as views, with the source tag of their rows in the combined table.
VIEW_MODELS = {"stage_generation": "regular", "stage_generation_nuclear": "nuclear"}


def build_warehouse(spark: SparkSession, tables_dir: str, store: TableStore,
                    database: str = "voltaframe") -> tuple[DataFrame, Warehouse]:
    """Build every model in dependency order; returns (model, row_count) and the built graph.

    The combined table is landed once and the marts read it back, so the feeds are
    scanned and joined a single time.  The staging models are views over it in
    ``database`` of the session's catalogue, where other sessions find them.
    """
    wh = Warehouse(spark, tables_dir)
    combined = store.replace("combine_generation", wh.combine_generation)
    wh.combine_generation = combined
    create_staging_views(wh, store, database)
    landed = {"combine_generation": combined}
    landed["forecasts"] = store.replace("forecasts", wh.forecasts)
    wh.__dict__["_forecast_ingest"] = (landed["forecasts"], wh.forecast_rejects)
    # the summary is stored by report_year so date-bounded readers skip whole years
    # and sorted within files, so a state or date filter skips row groups
    summary = (wh.monthly_generation_summary.hint("rebalance", "report_year")
               .sortWithinPartitions("report_year", "state", "report_date"))
    landed["monthly_generation_summary"] = store.replace("monthly_generation_summary", summary, ["report_year"])
    wh.__dict__["monthly_generation_summary"] = landed["monthly_generation_summary"].select(*summary.columns)
    for name in ("fuel_dimension", "plant_dimension", "generation_fact"):
        landed[name] = store.replace(name, getattr(wh, name))
        wh.__dict__[name] = landed[name].select(*getattr(wh, name).columns)
    wh.__dict__["generation_core"] = wh.generation_fact.select(*marts.CORE_COLUMNS)
    landed["actual_vs_forecast"] = store.replace("actual_vs_forecast", wh.actual_vs_forecast)
    landed["data_center_dimension"] = store.replace("data_center_dimension",
                                                    wh.data_center_dimension)
    counts = []
    for name in MODEL_ORDER:
        df = spark.table(f"{database}.{name}") if name in VIEW_MODELS else landed[name]
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("model"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out, wh
