"""Every data check on a passing and a failing set of small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltaframe.operators import checks as C

D = dt.date


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


CASES = {
    "accepted_range": (
        lambda s: C.accepted_range(_df(s, [(20.0,), (None,)], "x double"), "x", 17, 72),
        lambda s: C.accepted_range(_df(s, [(80.0,), (None,)], "x double"), "x", 17, 72)),
    "accepted_values": (
        lambda s: C.accepted_values(_df(s, [("final",), (None,)], "m string"), "m",
                                    ["final", "provisional"]),
        lambda s: C.accepted_values(_df(s, [("Final",)], "m string"), "m", ["final"])),
    "not_accepted_values": (
        lambda s: C.not_accepted_values(_df(s, [("final",)], "m string"), "m", ["ytd"]),
        lambda s: C.not_accepted_values(_df(s, [("ytd",), ("ytd",)], "m string"), "m", ["ytd"])),
    "at_least_one": (
        lambda s: C.at_least_one(_df(s, [(1, None), (1, 2.0)], "k long, v double"), "v", ["k"]),
        lambda s: C.at_least_one(_df(s, [(1, None), (2, 1.0)], "k long, v double"), "v", ["k"])),
    "not_constant": (
        lambda s: C.not_constant(_df(s, [(1, 1.0), (1, 2.0), (2, None)], "k long, v double"),
                                 "v", ["k"]),
        lambda s: C.not_constant(_df(s, [(1, 1.0), (1, 1.0), (1, None)], "k long, v double"),
                                 "v", ["k"])),
    "not_empty_string": (
        lambda s: C.not_empty_string(_df(s, [("a",), (None,)], "v string"), "v"),
        lambda s: C.not_empty_string(_df(s, [("  ",)], "v string"), "v")),
    "not_null_proportion": (
        lambda s: C.not_null_proportion(_df(s, [(1.0,), (2.0,)], "v double"), "v", 0.95),
        lambda s: C.not_null_proportion(_df(s, [(1.0,), (None,)], "v double"), "v", 0.95)),
    "expression_is_true": (
        lambda s: C.expression_is_true(_df(s, [(1.0, 2.0), (None, 1.0)], "a double, b double"),
                                       "a <= b"),
        lambda s: C.expression_is_true(_df(s, [(3.0, 2.0)], "a double, b double"), "a <= b")),
    "columns_equal": (
        lambda s: C.columns_equal(_df(s, [(1, 1), (None, 2)], "a long, b long"),
                                  F.col("a"), F.col("b")),
        lambda s: C.columns_equal(_df(s, [(1, 2)], "a long, b long"), F.col("a"), F.col("b"))),
    "unique_combination": (
        lambda s: C.unique_combination(_df(s, [(1, "a"), (1, "b")], "k long, v string"),
                                       ["k", "v"]),
        lambda s: C.unique_combination(_df(s, [(1, None), (1, None)], "k long, v string"),
                                       ["k", "v"])),
    "unique": (
        lambda s: C.unique(_df(s, [(1,), (None,), (None,)], "k long"), "k"),
        lambda s: C.unique(_df(s, [(1,), (1,)], "k long"), "k")),
    "not_null": (
        lambda s: C.not_null(_df(s, [(1,)], "k long"), "k"),
        lambda s: C.not_null(_df(s, [(None,)], "k long"), "k")),
    "relationships_where": (
        lambda s: C.relationships_where(_df(s, [(1,), (None,)], "k long"), "k",
                                        _df(s, [(1,)], "k long"), "k"),
        lambda s: C.relationships_where(_df(s, [(2,)], "k long"), "k",
                                        _df(s, [(1,), (None,)], "k long"), "k")),
    "equal_rowcount": (
        lambda s: C.equal_rowcount(_df(s, [(1,)], "k long"), _df(s, [(1,)], "k long"), ["k"]),
        lambda s: C.equal_rowcount(_df(s, [(1,)], "k long"), _df(s, [(2,)], "k long"), ["k"])),
    "fewer_rows_than": (
        lambda s: C.fewer_rows_than(_df(s, [(1,)], "k long"), _df(s, [(1,), (1,)], "k long"),
                                    ["k"]),
        lambda s: C.fewer_rows_than(_df(s, [(1,)], "k long"), _df(s, [(1,)], "k long"), ["k"])),
    "cardinality_equality": (
        lambda s: C.cardinality_equality(_df(s, [(1,), (1,)], "k long"), "k",
                                         _df(s, [(1,), (1,)], "k long"), "k"),
        lambda s: C.cardinality_equality(_df(s, [(1,)], "k long"), "k",
                                         _df(s, [(1,), (1,)], "k long"), "k")),
    "equality": (
        lambda s: C.equality(_df(s, [(1, None)], "a long, b string"),
                             _df(s, [(1, None), (1, None)], "a long, b string")),
        lambda s: C.equality(_df(s, [(1, "x")], "a long, b string"),
                             _df(s, [(1, "y")], "a long, b string"))),
    "mutually_exclusive_ranges": (
        lambda s: C.mutually_exclusive_ranges(
            _df(s, [(1, 0, 5), (1, 5, 9), (2, 0, 9)], "k long, lo long, hi long"),
            F.col("lo"), F.col("hi"), ["k"]),
        lambda s: C.mutually_exclusive_ranges(
            _df(s, [(1, 0, 5), (1, 4, 9)], "k long, lo long, hi long"),
            F.col("lo"), F.col("hi"), ["k"])),
    "sequential_values": (
        lambda s: C.sequential_values(_df(s, [(1, 1), (1, 2), (2, 7)], "k long, v long"), "v", 1,
                                      ["k"]),
        lambda s: C.sequential_values(_df(s, [(1, 1), (1, 3)], "k long, v long"), "v", 1, ["k"])),
    "recency": (
        lambda s: C.recency(_df(s, [(D(2025, 6, 1),)], "d date"), "d", D(2025, 7, 1), "6 months"),
        lambda s: C.recency(_df(s, [(D(2024, 6, 1),)], "d date"), "d", D(2025, 7, 1), "6 months")),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_check_passes_and_fails(spark, name):
    passing, failing = CASES[name]
    assert passing(spark).count() == 0, f"{name} flagged valid rows"
    assert failing(spark).count() > 0, f"{name} missed invalid rows"


def test_range_gap_modes(spark):
    df = _df(spark, [(1, 0, 5), (1, 6, 9)], "k long, lo long, hi long")
    touching = _df(spark, [(1, 0, 5), (1, 5, 9)], "k long, lo long, hi long")
    assert C.mutually_exclusive_ranges(df, F.col("lo"), F.col("hi"), ["k"],
                                       gaps="not_allowed").count() == 1
    assert C.mutually_exclusive_ranges(touching, F.col("lo"), F.col("hi"), ["k"],
                                       gaps="required").count() == 1
    zero = _df(spark, [(1, 3, 3)], "k long, lo long, hi long")
    assert C.mutually_exclusive_ranges(zero, F.col("lo"), F.col("hi"), ["k"]).count() == 1
    assert C.mutually_exclusive_ranges(zero, F.col("lo"), F.col("hi"), ["k"],
                                       zero_length_range_allowed=True).count() == 0


def test_shared_passes_count_what_each_check_returns(spark, tables_root):
    from voltaframe.operators.checks import run_checks
    from voltaframe.plans import quality
    from voltaframe.plans.warehouse import Warehouse

    w = Warehouse(spark, f"{tables_root}/odd")
    status = run_checks(spark, quality.configured_checks(w))
    assert status._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") <= 27
    counted = {r["check_name"]: r["failures"] for r in status.collect()}
    assert counted.keys() == quality.THRESHOLD_CHECKS.keys()
    for name in quality.shared_passes(w):
        assert counted[name] == quality.THRESHOLD_CHECKS[name](w).count(), name
