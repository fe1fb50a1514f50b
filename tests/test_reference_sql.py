"""Every query with reference SQL returns exactly what the SQL states (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_bag, duckdb_views
from voltaframe import jobs
from voltaframe.oracle import oracle_queries

ORACLES = oracle_queries()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, tables_root, name, folder):
    tables_dir = os.path.join(tables_root, folder)
    df = getattr(jobs, name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    con = duckdb_views(tables_dir)
    expected = con.execute(ORACLES[name]).fetchall()
    sql_cols = [d[0] for d in con.description]
    assert df.columns == sql_cols, f"columns differ: {df.columns} vs {sql_cols}"
    assert_same_bag(rows, expected, df.columns)
