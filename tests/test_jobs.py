"""Jobs without reference SQL, checked on the test tables and on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from voltaframe import jobs
from voltaframe.operators.fuzzy import lcs_ratio
from voltaframe.sources.landing import TableStore
from voltaframe.sources.schemas import SOURCES
from voltaframe.sources.tables import Sources
from voltaframe.sources.workbook import ingest_forecasts


def write_tables(spark, tables: dict[str, list[tuple]], base: str | None = None) -> str:
    """A folder of input tables with their declared schemas, copied from ``base`` if given."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in SOURCES:
        if name in tables:
            df = spark.createDataFrame(tables[name], SOURCES[name])
        elif base:
            df = Sources(spark, base).table(name)
        else:
            df = spark.createDataFrame([], SOURCES[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _page(cards: list[str], extra: str = "") -> str:
    return ("<html><head><script>var x = '<div class=\"dc-card\">';</script>"
            "<style>.dc-card{}</style></head><body>" + extra + "".join(cards) + "</body></html>")


def _card(name, metas, cls="dc-card"):
    inner = (f'<h3 class="dc-name">{name}</h3>' if name is not None else "")
    inner += "".join(f'<p class="dc-meta">{m}</p>' for m in metas)
    return f'<div class="{cls}">{inner}</div>'


T0 = dt.datetime(2025, 9, 7, 2, 0, 0)


def test_extract_data_centers_rules(spark):
    # invented listing pages for the test
    p1 = _page([_card(" Alpha &amp; Co\n", ["Prov", " 1 Main St,\nTown "]),
                _card("", ["Prov", "2 Main St"]),
                _card("Beta", ["only meta"]),
                _card(None, ["a", "b"]),
                _card("Gamma", ["Prov", "3 Main St", "extra"], cls="featured dc-card"),
                _card("Gamma", ["Prov", "3 Main St", "extra"])],
               extra="<!-- <div class=\"dc-card\"><h3 class=\"dc-name\">Ghost</h3> -->")
    old = _page([_card("Old", ["P", "9 Old St"])])
    new = _page([_card("New", ["P", "8 New St"])])
    pages = [
        (1, "HTTPS://www.dir.example/loc/illinois/?page=1&utm_source=x", 1, T0, p1),
        (2, "dir.example/loc/illinois?page=2", 2, T0, old),
        (3, "http://dir.example/loc/illinois?page=2&source=y", 2, T0 + dt.timedelta(hours=1), new),
        (4, "https://dir.example/loc/illinois?page=11", 11, T0, new),
        (5, "https://dir.example/loc/texas", 2, T0, old),
        (6, "https://dir.example/loc/texas?page=2", 2, T0, new),
    ]
    folder = write_tables(spark, {"listing_pages": pages})
    got = sorted(tuple(r) for r in jobs.extract_data_centers(spark, folder).collect())
    assert got == sorted([
        ("/loc/illinois", 1, 1, "Alpha & Co", "1 Main St,\nTown"),
        ("/loc/illinois", 1, 5, "Gamma", "3 Main St"),
        ("/loc/illinois", 1, 6, "Gamma", "3 Main St"),
        ("/loc/illinois", 2, 1, "New", "8 New St"),
        ("/loc/texas", 2, 1, "New", "8 New St"),   # equal fetch times: larger page id wins
    ])


def test_geocode_snapshot_restore_refresh(spark):
    # invented pages, gazetteer answers and snapshots for the test
    pages = [(1, "https://d.example/l/a?page=1", 1, T0,
              _page([_card("A", ["p", "1 St"]), _card("B", ["p", "2 St"]),
                     _card("C", ["p", "3 St"]), _card("A", ["p", "1 St"])]))]
    cands = [("1 St", 2, 10.0, 10.0, "us", "x"), ("1 St", 1, 5.0, 6.0, "us", "x"),
             ("1 St", 1, 4.0, 9.0, "us", "x"), ("2 St", 1, 7.0, 7.0, "ca", "x"),
             ("3 St ", 1, 1.0, 1.0, "us", "x")]
    snaps = [(dt.datetime(2025, 6, 1), "Z", "9 St", 1.0, 2.0),
             (dt.datetime(2025, 8, 1), "Y", "8 St", None, None),
             (dt.datetime(2025, 8, 1), "Y", "8 St", None, None)]
    folder = write_tables(spark, {"listing_pages": pages, "geocode_candidates": cands,
                                  "data_center_snapshots": snaps})
    geo = {(r["name"], r["card_pos"]): (r["latitude"], r["longitude"])
           for r in jobs.geocode_data_centers(spark, folder).collect()}
    assert geo == {("A", 1): (4.0, 9.0), ("B", 2): (None, None), ("C", 3): (None, None),
                   ("A", 4): (4.0, 9.0)}
    restored = sorted(tuple(r) for r in jobs.restore_data_centers(spark, folder).collect())
    assert restored == [("Y", "8 St", None, None), ("Y", "8 St", None, None)]
    saved = f"{folder}/saved"
    Sources(spark, folder).data_center_snapshots.write.partitionBy("snapshot_ts").parquet(saved)
    store = jobs.snapshot_data_centers(spark, folder, saved)
    assert store.count() == 3 + 4
    assert store.filter(F.col("snapshot_ts") == dt.datetime(2025, 9, 8)).count() == 4
    assert jobs.snapshot_data_centers(spark, folder, saved, dt.datetime(2025, 9, 9)).count() == 3 + 4 + 4
    refreshed = sorted(tuple(r) for r in jobs.refresh_data_centers(spark, folder).collect())
    assert refreshed == sorted([("A", "1 St", 4.0, 9.0), ("B", "2 St", None, None),
                                ("C", "3 St", None, None), ("A", "1 St", 4.0, 9.0)])
    # no pages: fall back to the newest snapshot and geocode it again
    fallback = write_tables(spark, {"data_center_snapshots": snaps,
                                    "geocode_candidates": [("8 St", 1, 3.0, 4.0, "us", "x")]})
    assert sorted(tuple(r) for r in jobs.refresh_data_centers(spark, fallback).collect()) == [
        ("Y", "8 St", 3.0, 4.0), ("Y", "8 St", 3.0, 4.0)]
    # neither pages nor snapshots: the load fails
    with pytest.raises(RuntimeError):
        jobs.refresh_data_centers(spark, write_tables(spark, {}))
    # an empty current table adds no snapshot
    empty = write_tables(spark, {"data_center_snapshots": snaps})
    assert jobs.snapshot_data_centers(spark, empty, saved).count() == 3 + 4 + 4
    assert jobs.snapshot_data_centers(spark, empty).count() == 0


def test_data_center_dimension_ids(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    dim = jobs.data_center_dimension(spark, folder).orderBy("data_center_id").collect()
    restored = jobs.restore_data_centers(spark, folder).count()
    assert [r["data_center_id"] for r in dim] == list(range(1, restored + 1))
    keys = [(r["data_center_name"] is None, (r["data_center_name"] or "").encode(),
             r["address"] is None, (r["address"] or "").encode()) for r in dim]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_laws(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    landed = jobs.ingest_load_forecasts(spark, tables)
    rejects = jobs.forecast_ingest_rejects(spark, tables)
    total = Sources(spark, tables).forecast_rows.count()
    assert landed.count() + rejects.count() == total
    assert landed.select("pk").distinct().count() == landed.count()
    full = [tuple(r) for r in landed.collect()]
    for cutoff in ("2016", "2019-load", "2020", "2099"):
        src, root = Sources(spark, tables), tempfile.mkdtemp()
        early, _ = ingest_forecasts(src.forecast_rows.filter(F.col("file_name") < cutoff), src.forecast_sheets)
        TableStore(spark, root).replace("forecasts", early)
        for _ in range(2):  # a second run appends nothing
            resumed = jobs.resume_forecast_ingest(spark, tables, root)
            assert_same_bag([tuple(r) for r in resumed.collect()], full, resumed.columns)


def test_land_sources_and_build_warehouse(spark, tables_root):
    tables = os.path.join(tables_root, "odd")
    src = Sources(spark, tables)
    counts = {r["table_name"]: r["row_count"] for r in jobs.land_sources(spark, tables).collect()}
    assert counts == {n: src.table(n).count()
                      for n in ("plants", "generation_fuel", "generation_fuel_nuclear")}
    root = tempfile.mkdtemp(prefix="wh-")
    first = {r["model"]: r["row_count"] for r in jobs.build_warehouse(spark, tables, root).collect()}
    again = {r["model"]: r["row_count"] for r in jobs.build_warehouse(spark, tables, root).collect()}
    assert first == again
    for model, n in first.items():
        assert getattr(jobs, model)(spark, tables).count() == n, model


def test_served_forecast_metrics(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    avf = jobs.actual_vs_forecast(spark, tables).toPandas().sort_values("report_date")
    for season, job in ((1, jobs.forecast_mase_by_vintage), (12, jobs.seasonal_mase_by_vintage)):
        got = {r["series"]: r["mase"] for r in job(spark, tables).collect()}
        assert sorted(got) == [f"forecast_{y}" for y in range(2016, 2024)]
        for col, value in got.items():
            sub = avf[avf["actual_generation_gwh"].notna() & avf[col].notna()]
            a, f = sub["actual_generation_gwh"].tolist(), sub[col].tolist()
            if len(a) <= season:
                assert value is None
                continue
            den = sum(abs(a[i] - a[i - season]) for i in range(season, len(a))) / (len(a) - season)
            num = sum(abs(x - y) for x, y in zip(a, f)) / len(a)
            assert value == pytest.approx(num / den)
    trends = jobs.forecast_trend_lines(spark, tables).toPandas()
    import numpy as np
    for series in ("actual_generation_gwh", "forecast_2023"):
        sub = trends[trends["series"] == series]
        src = avf[avf[series].notna()]
        assert len(sub) == len(src)
        x = np.array([d.toordinal() for d in sub["report_date"]], dtype=float)
        b, a = np.polyfit(x, sub["value"].to_numpy(), 1)
        assert np.allclose(sub["fitted"].to_numpy(), a + b * x)


def test_export_json_round_trip(spark, tables_root):
    tables = os.path.join(tables_root, "odd")
    served = [tuple(r) for r in jobs.national_monthly_mix(spark, tables).collect()]
    records = [json.loads(r["record"]) for r in jobs.export_json_records(spark, tables).collect()]
    assert all(list(r) == ["report_date", "fuel_category", "generation_mwh"] for r in records)
    assert_same_bag([(r["report_date"], r["fuel_category"], r["generation_mwh"]) for r in records],
                    served, ["report_date", "fuel_category", "generation_mwh"])


def test_approx_generator_counts_within_bound(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    approx = {(r["state"], r["report_date"]): r["approx_generators"]
              for r in jobs.approx_generator_counts(spark, tables).collect()}
    exact = {(r["state"], r["report_date"]): r["n"] for r in
             jobs.stage_generation(spark, tables).groupBy("state", "report_date")
             .agg(F.count_distinct("generator_composite_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.15 * exact[k]) for k in exact)


def test_fuzzy_name_actuals_match_brute_force(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    summary = jobs.monthly_generation_summary(spark, tables).filter(F.col("state") == "IL")
    names = jobs.simplify_resource_names(spark, tables).filter(
        (F.col("zone_name") == "COMED") & F.col("simplified_name").isNotNull())
    by_year: dict[int, set] = {}
    for r in names.collect():
        by_year.setdefault(r["file_year"], set()).add(r["simplified_name"])
    want: dict[tuple, float] = {}
    for r in summary.collect():
        name = r["plant_name_eia"]
        if name is None:
            continue
        if any(lcs_ratio(name.upper(), s) > 80 for s in by_year.get(r["report_year"], ())):
            key = (r["report_date"].year, r["report_date"].month)
            want[key] = want.get(key, 0.0) + (r["total_net_generation_mwh"] or 0.0)
    got = {(r["forecast_year"], r["month"]): r["actual_generation_gwh"]
           for r in jobs.actual_vs_forecast_by_name(spark, tables).collect()}
    for k, v in got.items():
        if k in want:
            assert v == pytest.approx(want[k] / 1000)
        else:
            assert v is None
    assert any(v is not None for v in got.values())


def test_checks_runners(spark, tables_root):
    tables = os.path.join(tables_root, "odd")
    status = {r["check_name"]: (r["failures"], r["status"])
              for r in jobs.run_checks_with_thresholds(spark, tables).collect()}
    assert len(status) == 18
    for name, (failures, st) in status.items():
        assert failures == getattr(jobs, name)(spark, tables).count()
        assert st == ("error" if failures > 0 else "pass")
    tests = {r["test_name"]: r["failures"] for r in jobs.run_declared_tests(spark, tables).collect()}
    assert tests["no_missing_months"] == jobs.missing_months_check(spark, tables).count()
    assert tests["plants_plant_id_eia_unique"] == 0
    with pytest.raises(RuntimeError):
        jobs.run_checks_with_thresholds(spark, tables, fail=True)


def test_table_columns_check(spark, tables_root):
    base = os.path.join(tables_root, "odd")
    folder = tempfile.mkdtemp(prefix="cols-")
    for name in SOURCES:
        df = Sources(spark, base).table(name)
        if name == "plants":
            df = df.drop("timezone").withColumn("Owner", F.lit("x"))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    got = sorted(tuple(r) for r in jobs.check_table_columns(spark, folder).collect())
    assert got == [("plants", "OWNER", "unexpected"), ("plants", "TIMEZONE", "missing")]
    assert jobs.check_table_columns(spark, base).count() == 0


def test_display_reshapes(spark, tables_root):
    from voltaframe.functions.columns import parse_iso_text
    from voltaframe.plans.forecasts import trend_lines_wide
    from voltaframe.plans.resources import names_wide
    tables = os.path.join(tables_root, "sf0.01")
    long = jobs.resource_names_by_year(spark, tables)
    years = sorted({r["file_year"] for r in long.collect()})
    wide = names_wide(long, years).collect()
    for r in long.collect():
        assert wide[r["position"] - 1][str(r["file_year"])] == r["simplified_name"]
    trends = jobs.forecast_trend_lines(spark, tables)
    both = trend_lines_wide(trends)
    dates = {r["report_date"] for r in trends.collect()}
    assert both.count() == len(dates)
    served = jobs.national_monthly_mix(spark, tables).select(
        parse_iso_text("report_date").cast("date").alias("d")).first()["d"]
    assert isinstance(served, dt.date)


def test_served_queries_over_a_built_store(spark, tables_root):
    from voltaframe.plans import served
    from voltaframe.plans.warehouse import Warehouse
    from voltaframe.sources.landing import TableStore
    tables = os.path.join(tables_root, "odd")
    root = tempfile.mkdtemp(prefix="wh-served-")
    jobs.build_warehouse(spark, tables, root).collect()
    store = TableStore(spark, root)
    built = Warehouse.over_store(spark, tables, store)
    plan = built.monthly_generation_summary._jdf.queryExecution().executedPlan().toString()
    assert "generation_fuel.parquet" not in plan
    got = [tuple(r) for r in served.monthly_mix(built.monthly_generation_summary).collect()]
    want = [tuple(r) for r in jobs.national_monthly_mix(spark, tables).collect()]
    assert_same_bag(got, want, ["report_date", "fuel_category", "generation_mwh"])
