"""Streaming jobs give the batch result for any batching and after a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from voltaframe.sources.landing import TableStore
from voltaframe.sources.tables import Sources
from voltaframe.sources import workbook
from voltaframe.streaming import forecasts as sf
from voltaframe.streaming import generation as sg
from voltaframe.streaming.sources import read_stream_parts


def _split_table(spark, df, parts: int, order_col: str, descending: bool = False) -> str:
    """Write ``df`` as ``parts`` Parquet files, in order of ``order_col`` (shuffled arrival)."""
    folder = tempfile.mkdtemp(prefix="stream-parts-")
    ordered = df.orderBy(F.col(order_col).desc() if descending else F.col(order_col))
    ordered.repartitionByRange(parts, F.col(order_col).desc() if descending
                               else F.col(order_col)).write.mode("overwrite").parquet(folder)
    return folder


def _batch_totals(gen):
    return (gen.filter(F.col("net_generation_mwh").isNotNull() & (F.col("net_generation_mwh") >= 0))
            .groupBy("plant_id_eia", "report_date")
            .agg(F.sum("net_generation_mwh").alias("net_generation_mwh"),
                 F.count(F.lit(1)).alias("record_count")))


def test_totals_any_batching_and_restart(spark, tables_root):
    src = Sources(spark, os.path.join(tables_root, "odd"))
    gen = src.generation_fuel
    # newest months first, so every later batch holds late rows for old months
    parts = _split_table(spark, gen, 4, "report_date", descending=True)
    files = sorted(p for p in os.listdir(parts) if p.endswith(".parquet"))
    root = tempfile.mkdtemp(prefix="stream-root-")
    store = TableStore(spark, root)
    ck = os.path.join(root, "_progress")
    # first run sees only two files, then stops
    staging_dir = tempfile.mkdtemp(prefix="stream-in-")
    for f in files[:2]:
        os.link(os.path.join(parts, f), os.path.join(staging_dir, f))
    sg.run_plant_month_totals(read_stream_parts(spark, staging_dir, "generation_fuel", 1),
                              store, ck)
    # restart from saved progress after the rest arrives
    for f in files[2:]:
        os.link(os.path.join(parts, f), os.path.join(staging_dir, f))
    out = sg.run_plant_month_totals(read_stream_parts(spark, staging_dir, "generation_fuel", 1),
                                    store, ck)
    expected = _batch_totals(gen)
    assert_same_bag([tuple(r) for r in out.collect()], [tuple(r) for r in expected.collect()],
                    out.columns)
    # a further restart with nothing new changes nothing
    again = sg.run_plant_month_totals(read_stream_parts(spark, staging_dir, "generation_fuel", 1),
                                      store, ck)
    assert again.count() == expected.count()


def test_forecast_upsert_any_order(spark, tables_root):
    src = Sources(spark, os.path.join(tables_root, "odd"))
    rows, sheets = src.forecast_rows, src.forecast_sheets
    # latest workbook rows arrive first, so held rows must be replaced by earlier ones
    parts = _split_table(spark, rows, 5, "row_number", descending=True)
    root = tempfile.mkdtemp(prefix="stream-fc-")
    out = sf.run_forecast_upsert(read_stream_parts(spark, parts, "forecast_rows", 1), sheets,
                                 TableStore(spark, root), os.path.join(root, "_progress"))
    expected, _ = workbook.ingest_forecasts(rows, sheets)
    assert_same_bag([tuple(r) for r in out.collect()],
                    [tuple(r) for r in expected.select(*out.columns).collect()], out.columns)


def test_watermark_drops_only_late_rows(spark, tables_root):
    src = Sources(spark, os.path.join(tables_root, "odd"))
    gen = src.generation_fuel
    parts = _split_table(spark, gen, 3, "report_date")
    root = tempfile.mkdtemp(prefix="stream-wm-")
    sg.run_monthly_totals_with_watermark(read_stream_parts(spark, parts, "generation_fuel", 1),
                                         os.path.join(root, "out"), os.path.join(root, "_p"),
                                         "62 days")
    out = spark.read.parquet(os.path.join(root, "out"))
    batch = (gen.filter(F.col("net_generation_mwh") >= 0)
             .groupBy(F.trunc("report_date", "month").alias("report_month"))
             .agg(F.count(F.lit(1)).alias("n")))
    got = {r["report_month"]: r["record_count"] for r in out.collect()}
    want = {r["report_month"]: r["n"] for r in batch.collect()}
    # emitted months never count more rows than exist, and months arriving in
    # order are complete; the newest months stay open behind the watermark
    assert got and all(got[m] <= want[m] for m in got)
    assert sum(got.values()) >= 0.9 * sum(want[m] for m in got)


def test_watermark_drops_a_month_reported_after_it_closed(spark):
    root = tempfile.mkdtemp(prefix="stream-late-")
    schema = "report_date date, net_generation_mwh double"

    def arrive(*rows):
        spark.createDataFrame([(dt.date(*day), mwh) for day, mwh in rows], schema).coalesce(1).write.mode(
            "append").parquet(f"{root}/in")
        sg.run_monthly_totals_with_watermark(spark.readStream.schema(schema).parquet(f"{root}/in"),
                                             f"{root}/out", f"{root}/progress", "62 days")
        return {(r["report_month"].isoformat(), r["net_generation_mwh"], r["record_count"])
                for r in spark.read.parquet(f"{root}/out").collect()}

    # made-up reports: December closes January and leaves November open
    assert arrive(((2024, 1, 1), 10.0), ((2024, 11, 1), 20.0), ((2024, 12, 1), 30.0)) == {("2024-01-01", 10.0, 1)}
    # January comes too late and is dropped, November is still counted
    assert arrive(((2024, 1, 1), 500.0), ((2024, 11, 1), 1.0), ((2025, 6, 1), 2.0)) == {
        ("2024-01-01", 10.0, 1), ("2024-11-01", 21.0, 2), ("2024-12-01", 30.0, 1)}


@pytest.mark.parametrize("descending", [False, True])
def test_latest_month_by_state_over_several_batches(spark, tables_root, descending):
    src = Sources(spark, os.path.join(tables_root, "odd"))
    parts = _split_table(spark, src.generation_fuel, 4, "report_date", descending)
    root = tempfile.mkdtemp(prefix="stream-state-")
    out = sg.run_latest_by_state(read_stream_parts(spark, parts, "generation_fuel", 1), src.plants,
                                 TableStore(spark, root), os.path.join(root, "_progress"))
    expected = sg.latest_by_state(src.generation_fuel, src.plants)
    assert_same_bag([tuple(r) for r in out.collect()], [tuple(r) for r in expected.collect()], out.columns)


def test_readers_open_the_newest_base_and_the_epochs_since(spark, tmp_path, monkeypatch):
    from voltaframe.streaming import sinks

    monkeypatch.setattr(sinks, "EPOCHS_PER_BASE", 3)
    frame = spark.createDataFrame([], "k string, v int")
    sink, want = sinks.KeyedUpsertSink(TableStore(spark, str(tmp_path)), "t", ["k"], frame.schema), {}
    for epoch in range(8):
        rows = {key: epoch * 10 + i for i, key in enumerate([None, "a", f"b{epoch}"]) if (epoch + i) % 3}
        want |= rows
        for _ in range(1 + (epoch == 5)):  # the last epoch before a base is delivered twice
            sink(spark.createDataFrame(list(rows.items()), frame.schema), epoch)
        assert dict(map(tuple, sink.read().collect())) == want
    plan = sink.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(epoch" in plan and "(epoch" in plan and "> 5)" in plan
