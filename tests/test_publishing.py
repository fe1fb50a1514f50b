"""Feeds that switch together, the gate for new reports, staging views and stored sketches."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tests.test_jobs import write_tables
from voltaframe import jobs
from voltaframe.plans.generators import generator_sketches, generators_between, rolling_generators
from voltaframe.sources.feeds import FeedFolder
from voltaframe.sources.landing import TableStore

QUERIES = {"il-data-centers": "data_centers_with_coordinates", "il-power-plants": "plants_in_box_primary_fuel",
           "us-monthly-generation": "national_monthly_mix", "il-monthly-generation": "state_monthly_mix",
           "actual-vs-forecast": "actual_vs_forecast_served", "actual-vs-forecast-mase": "forecast_mase_by_vintage"}


def test_all_feeds_hold_their_queries_rows_after_publishing_twice(spark, tables_root, tmp_path):
    tables, root = os.path.join(tables_root, "odd"), str(tmp_path / "feeds")
    jobs.build_warehouse(spark, tables, str(tmp_path / "warehouse"))
    first = jobs.publish_dashboard_feeds(spark, tables, root)
    second = jobs.publish_dashboard_feeds(spark, tables, root, warehouse_root=str(tmp_path / "warehouse"))
    assert sorted(first.collect()) == sorted(second.collect())
    counts = {r["feed"]: r["record_count"] for r in second.collect()}
    assert counts.keys() == QUERIES.keys()
    for feed, query in QUERIES.items():
        served = getattr(jobs, query)(spark, tables)
        records = [json.loads(r["record"]) for r in FeedFolder(spark, root).read(feed).collect()]
        assert len(records) == counts[feed] and all(list(r) == served.columns for r in records)
        assert_same_bag([tuple(r.values()) for r in records], [tuple(r) for r in served.collect()], served.columns)


def test_readers_see_the_old_feeds_until_all_new_ones_are_written(spark, tmp_path):
    feeds = FeedFolder(spark, str(tmp_path))
    with pytest.raises(LookupError):
        feeds.read("a")
    rows = spark.range(2).select("id", F.lit(None).cast("string").alias("x.y"))
    feeds.publish({"a": rows, "b": rows.limit(0)})
    with pytest.raises(Exception, match="broken"):
        feeds.publish({"a": rows.limit(1), "b": rows.withColumn("id", F.raise_error(F.lit("broken")))})
    assert sorted(r["record"] for r in feeds.read("a").collect()) == ['{"id":0,"x.y":null}', '{"id":1,"x.y":null}']
    assert feeds.read("b").count() == 0
    feeds.publish({"a": rows.limit(1)})
    assert feeds.read("a").count() == 1


def test_exporting_again_replaces_the_records(spark, tables_root, tmp_path):
    tables = os.path.join(tables_root, "sf0.001")
    counts = {jobs.export_json_records(spark, tables, str(tmp_path)).count() for _ in range(2)}
    assert counts == {jobs.national_monthly_mix(spark, tables).count()}
    assert FeedFolder(spark, str(tmp_path)).read("us-monthly-generation").count() in counts


def test_gate_keeps_its_status_when_it_stops_a_run(spark, tmp_path):
    empty, root = write_tables(spark, {}), str(tmp_path / "gate")
    with pytest.raises(RuntimeError):
        jobs.gate_new_generation(spark, empty, root, fail=True)
    status = {r["check_name"]: (r["counted"], r["status"]) for r in TableStore(spark, root).read("gate_status").collect()}
    assert status == {"reports_present": (0, "error"), "months_present": (0, "error"), "final_without_generation": (0, "pass"),
                      "unknown_plants": (0, "pass"), "fuel_above_total": (0, "pass")}


def test_gate_lands_exactly_the_rows_it_checked(spark, tmp_path):
    def row(year, month, mwh):
        return (1, dt.date(year, month, 1), None, None, None, None, "final", mwh, 1.0, 2.0, None, None, None)

    tables = write_tables(spark, {"plants": [(1, *[None] * 9)], "generation_fuel": [row(2024, m, 1.0) for m in range(1, 13)] + [row(2023, 12, None)]})
    status = jobs.gate_new_generation(spark, tables, str(tmp_path / "gate"), fail=True)
    assert {r["check_name"]: r["status"] for r in status.collect()} == {
        "reports_present": "pass", "months_present": "pass", "final_without_generation": "pass", "unknown_plants": "pass", "fuel_above_total": "warn"}
    landed = TableStore(spark, str(tmp_path / "gate")).read("new_generation")
    assert landed.count() == 12 and "_known" not in landed.columns


def test_other_sessions_query_the_staging_views(spark, tables_root, tmp_path):
    tables = os.path.join(tables_root, "sf0.001")
    for _ in range(2):
        jobs.build_warehouse(spark, tables, str(tmp_path))
    other = spark.newSession()
    for name in ("stage_generation", "stage_generation_nuclear"):
        view, model = other.table(f"voltaframe.{name}"), getattr(jobs, name)(spark, tables)
        assert view.columns == model.columns and view.count() == model.count() > 0


def test_any_period_is_counted_from_the_stored_sketches(spark):
    rng = random.Random(6)
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(30) if m != 17]
    rows = [(rng.choice(["IL", None]), rng.choice(months), f"g{rng.randrange(4000)}") for _ in range(30000)]
    rows += [("WI", months[0], None), ("WI", months[3], "g1"), ("WI", months[3], "g1")]
    sketches = generator_sketches(spark.createDataFrame(rows, "state string, report_month_start date, generator_composite_id string")).cache()

    def exact(state, first, last):
        return len({g for s, m, g in rows if s == state and first <= m <= last and g})

    rolling = rolling_generators(sketches).collect()
    assert {(r[0], r[1]) for r in rolling} == {(s, m) for s, m, _ in rows} and len(rolling) == len({(s, m) for s, m, _ in rows})
    for state, month, found in rolling:
        want = exact(state, month.replace(year=month.year - 1) + dt.timedelta(days=1), month)
        assert abs(found - want) <= 0.1 * want
    for state, found in generators_between(sketches, months[2], months[20]).collect():
        assert found == pytest.approx(exact(state, months[2], months[20]), rel=0.1)
