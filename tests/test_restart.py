"""What one process lands, another finds: tables, the built warehouse and keyed stream tables."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from voltaframe.sources.landing import TableStore
from voltaframe.sources.tables import Sources

OTHER_PROCESS = """
import sys
from voltaframe import jobs
from voltaframe.plans.warehouse import Warehouse
from voltaframe.session import build_session
from voltaframe.sources.landing import TableStore
from voltaframe.streaming import generation
from voltaframe.streaming.sources import read_stream_parts

tables, parts, root = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=4, extra_conf={"spark.checkpoint.dir": f"{root}/checkpoints",
                                                                    "spark.sql.warehouse.dir": f"{root}/spark"})
jobs.land_sources(spark, tables, f"{root}/landed")
jobs.build_warehouse(spark, tables, f"{root}/warehouse")
stream = read_stream_parts(spark, parts, "generation_fuel", 1)
generation.run_plant_month_totals(stream, TableStore(spark, f"{root}/totals"), f"{root}/progress")
"""


def test_a_new_process_finds_all_rows(spark, tables_root, tmp_path):
    from voltaframe.plans.warehouse import Warehouse
    from voltaframe.streaming import generation
    from voltaframe.streaming.sources import read_stream_parts

    tables, root, parts = os.path.join(tables_root, "sf0.001"), tmp_path / "root", tmp_path / "parts"
    gen = Sources(spark, tables).generation_fuel
    gen.repartition(4).write.parquet(str(tmp_path / "all"))
    files = sorted((tmp_path / "all").glob("*.parquet"))
    parts.mkdir()
    for f in files[:2]:
        shutil.copy(f, parts)
    subprocess.run([sys.executable, "-c", OTHER_PROCESS, tables, str(parts), str(root)], check=True,
                   cwd=os.path.dirname(os.path.dirname(__file__)), env=os.environ | {"PYTHONPATH": "."})

    assert TableStore(spark, f"{root}/landed").read("generation_fuel").count() == gen.count()
    built = Warehouse.over_store(spark, tables, TableStore(spark, f"{root}/warehouse"))
    fresh = Warehouse(spark, tables)
    assert built.monthly_generation_summary.count() == fresh.monthly_generation_summary.count()
    for f in files[2:]:
        shutil.copy(f, parts)
    totals = generation.run_plant_month_totals(read_stream_parts(spark, str(parts), "generation_fuel", 1),
                                               TableStore(spark, f"{root}/totals"), f"{root}/progress")
    kept = gen.where("net_generation_mwh >= 0")
    assert totals.count() == kept.select("plant_id_eia", "report_date").distinct().count()
    assert totals.agg(F.sum("record_count")).first()[0] == kept.count()


def test_append_and_unfinished_writes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("t")
    store.replace("t", spark.range(3))
    store.append("t", spark.range(10, 12))
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 1, 2, 10, 11]
    spark.range(99).write.parquet(f"{tmp_path}/t/v-0000000009-x-whole")
    os.remove(f"{tmp_path}/t/v-0000000009-x-whole/_SUCCESS")  # a write that never finished
    assert store.read("t").count() == 5
    store.replace("t", store.read("t").limit(1))
    assert store.read("t").count() == 1
