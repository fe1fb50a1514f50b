"""Plan shape: no query pairs all rows with all rows, and filters reach the scans."""

from __future__ import annotations

import inspect
import os

import pytest

from voltaframe import jobs

# Jobs that write tables or run streams execute while they are built; their
# plans are checked through the jobs they are made of.
WRITERS = {"land_sources", "build_warehouse", "resume_forecast_ingest", "snapshot_data_centers",
           "ingest_load_forecasts", "forecast_ingest_rejects", "extract_data_centers",
           "geocode_data_centers", "restore_data_centers",
           "refresh_data_centers", "export_json_records", "publish_dashboard_feeds",
           "gate_new_generation", "rolling_generator_counts", "apply_generation_deliveries", "run_checks_with_thresholds",
           "resource_name_set", "stream_generation_fact_totals", "stream_recency_by_state",
           "stream_monthly_totals_with_watermark", "stream_forecast_upsert"}
LAZY_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and name not in WRITERS
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_all_pairs_join(spark, tables_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(tables_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, tables_root):
    df = jobs.stage_generation(spark, os.path.join(tables_root, "sf0.001")).select(
        "plant_id_eia", "net_generation_mwh")
    plan = _plan(df)
    assert "GreaterThanOrEqual(net_generation_mwh,0.0)" in plan
    scan = [line for line in plan.splitlines() if "generation_fuel.parquet" in line][0]
    assert "fuel_consumed_mmbtu" not in scan


def test_skew_safe_plans_use_no_window_per_key(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    assert "Window" not in _plan(jobs.dedupe_generation_reports(spark, tables))
    from voltaframe.plans.warehouse import Warehouse
    assert "Window" not in _plan(Warehouse(spark, tables).forecasts)
    ranges = _plan(jobs.check_mutually_exclusive_ranges(spark, tables))
    assert "_split" in ranges


@pytest.mark.parametrize("name, scans", [
    ("heat_rate_buckets", 4), ("unpivot_fact_measures", 4), ("check_columns_equal", 4), ("unmatched_fuel_keys_check", 8),
    ("plant_primary_fuel_by_id", 8), ("plants_in_box_primary_fuel", 9), ("plant_operating_periods", 4)])
def test_fact_readers_do_not_compute_unused_shares(spark, tables_root, name, scans):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(tables_root, "sf0.001")))
    assert plan.count("FileScan parquet") <= scans
