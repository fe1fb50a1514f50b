"""Deliveries applied in parts, and forecasts that only see what was known."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from voltaframe import jobs
from voltaframe.plans.deliveries import apply_deliveries, monthly_totals
from voltaframe.plans.outlook import forecast_generation
from voltaframe.sources.landing import TableStore
from voltaframe.sources.tables import Sources


def test_applying_in_parts_gives_the_same_log(spark, tables_root, tmp_path):
    src = Sources(spark, os.path.join(tables_root, "odd"))
    store, arrived = TableStore(spark, str(tmp_path)), src.generation_deliveries
    whole = apply_deliveries(arrived, src.plants, TableStore(spark, str(tmp_path / "whole")))
    for until in ("2020-03-25", "2020-03-25", "2023-01-01", "2099-01-01"):
        log = apply_deliveries(arrived.filter(F.col("delivered_on") <= until), src.plants, store)
    assert_same_bag(log.collect(), whole.collect(), log.columns)
    totals = monthly_totals(store).read()
    want = whole.groupBy("state", "report_month_start").agg(F.max_by("total_after_mwh", "delivered_on").alias("total_mwh"))
    assert_same_bag(totals.collect(), want.collect(), totals.columns)
    with pytest.raises(ValueError):
        apply_deliveries(arrived.withColumn("delivered_on", F.lit(dt.date(2019, 1, 1))), src.plants, store)


def test_later_rows_do_not_shape_the_forecast(spark, tables_root):
    combined = jobs.combine_generation(spark, os.path.join(tables_root, "odd"))
    cutoff = dt.date(2023, 6, 1)
    known = combined.filter(F.col("report_month_start") <= cutoff)
    full, part = (forecast_generation(df, cutoff).collect() for df in (combined, known))
    assert_same_bag(full, part, ["state", "fuel_category", "report_month_start", "forecast_mwh"])
    assert len(full) == 12 * known.select("state", "fuel_category").distinct().count()
    assert {r["report_month_start"] for r in full} == {dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(6, 18)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_last_year(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    actual = {tuple(r)[:3]: r[3] for r in jobs.combine_generation(spark, tables).groupBy(
        "state", "fuel_category", "report_month_start").agg(F.sum("net_generation_mwh")).collect()}
    error = naive = 0.0
    for state, fuel, month, forecast in jobs.forecast_state_generation(spark, tables).collect():
        true = actual.get((state, fuel, month), 0.0)
        error += abs(forecast - true)
        naive += abs(actual.get((state, fuel, month.replace(year=month.year - 1)), 0.0) - true)
        assert forecast >= 0
    assert error <= 0.9 * naive
