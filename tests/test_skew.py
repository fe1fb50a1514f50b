"""Queries stay exact when one plant holds a third of all generation rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag, duckdb_views
from voltaframe import jobs
from voltaframe.oracle import oracle_queries
from voltaframe.sources.schemas import SOURCES
from voltaframe.sources.tables import Sources

SKEW_QUERIES = ["stage_generation", "generation_fact", "monthly_generation_summary",
                "plant_dimension", "check_mutually_exclusive_ranges",
                "dedupe_generation_reports", "check_unique_combination", "check_not_constant",
                "stream_generation_fact_totals"]


@pytest.fixture(scope="module")
def skewed_tables(spark, tables_root):
    """sf0.01 tables where the pseudo-plant's rows are repeated until it holds a third of them."""
    base = os.path.join(tables_root, "sf0.01")
    src = Sources(spark, base)
    gen = src.generation_fuel
    total = gen.count()
    hot = gen.filter(F.col("plant_id_eia") == 99999)
    copies = max(1, int((total / 2) / max(hot.count(), 1)))
    repeated = hot.crossJoin(spark.range(copies).withColumnRenamed("id", "_copy")).drop("_copy")
    folder = tempfile.mkdtemp(prefix="skewed-")
    for name in SOURCES:
        df = gen.unionByName(repeated) if name == "generation_fuel" else src.table(name)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", SKEW_QUERIES)
def test_skewed_query_matches_reference_sql(spark, skewed_tables, name):
    share = (Sources(spark, skewed_tables).generation_fuel
             .agg(F.avg((F.col("plant_id_eia") == 99999).cast("double"))).first()[0])
    assert share > 0.3
    df = getattr(jobs, name)(spark, skewed_tables)
    con = duckdb_views(skewed_tables)
    expected = con.execute(oracle_queries()[name]).fetchall()
    assert_same_bag([tuple(r) for r in df.collect()], expected, df.columns)
