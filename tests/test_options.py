"""Options of the checks and the reshaping operators on small rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltaframe.operators import checks as C
from voltaframe.operators.reshape import date_spine, group_by_first, intervals_between, pivot, union_relations
from voltaframe.operators.values import column_values_ranked


def test_union_where_filters_every_relation(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, name string")
    b = spark.createDataFrame([(1, 5.0), (3, 6.0)], "id long, size double")
    out = union_relations([("a", a), ("b", b)], where="id = 1")
    assert sorted(map(tuple, out.collect()), key=lambda r: r[-1]) == [(1, "x", None, "a"), (1, None, 5.0, "b")]


def test_equality_leaves_columns_out_or_rounds(spark):
    a = spark.createDataFrame([(1, 0.123, "old")], "id long, v double, note string")
    b = spark.createDataFrame([(1, 0.124, "new")], "id long, v double, note string")
    assert C.equality(a, b, exclude_columns=["NOTE"]).count() == 2
    assert C.equality(a, b, exclude_columns=["note"], precision=2).count() == 0
    assert C.equality(a, b, precision=2).count() == 2
    with pytest.raises(ValueError, match="not both"):
        C.equality(a, b, compare_columns=["id"], exclude_columns=["v"])


def test_distinct_pivot_takes_each_value_once(spark):
    df = spark.createDataFrame([(1, "gas", 5), (1, "gas", 5), (1, "gas", 7), (1, "coal", 2)], "k int, fuel string, v int")
    args = (["k"], "fuel", ["gas", "coal"])
    assert tuple(pivot(df, *args, then_value=F.col("v")).first()) == (1, 17, 2)
    assert tuple(pivot(df, *args, then_value=F.col("v"), distinct=True).first()) == (1, 12, 2)
    out = pivot(df, *args, agg="avg", then_value=F.col("v"), else_value=None, distinct=True)
    assert tuple(out.first()) == (1, 6.0, 2.0)


def test_recency_with_and_without_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 8),)], "at timestamp")
    now = dt.datetime(2024, 5, 2, 9)
    assert C.recency(df, "at", now, "1 day").count() == 1
    assert C.recency(df, "at", now, "1 day", ignore_time_component=True).count() == 0


@pytest.mark.parametrize("threshold, status", [
    (1, "error"), (2, "pass"), ("< 1", "pass"), ("<3", "error"), ("=2", "error"), ("!= 2", "pass")])
def test_thresholds_are_counts_or_comparisons(spark, threshold, status):
    rows = spark.range(2)
    spec = C.CheckSpec("two rows", lambda: rows, error_if=threshold, warn_if=5)
    assert C.run_checks(spark, [spec]).first()["status"] == status


def test_a_threshold_that_is_no_comparison_is_an_error(spark):
    with pytest.raises(ValueError, match="not a comparison"):
        C.run_checks(spark, [C.CheckSpec("wrong", lambda: spark.range(1), error_if="many")])


def test_values_ranked_by_another_aggregate(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("b", 9), ("c", 2), (None, 0)], "k string, v int")
    by_count = column_values_ranked(df, "k").orderBy("position").collect()
    assert [r["k"] for r in by_count] == ["b", "a", "c"]
    by_least = column_values_ranked(df, "k", order_by=F.min("v"), descending=False).orderBy("position").collect()
    assert [tuple(r) for r in by_least] == [("b", 1, 2), ("c", 2, 1), ("a", 3, 1)]


def test_hours_and_interval_counts(spark):
    spine = date_spine(spark, "hour", dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 2, 1))
    assert [r[0].hour for r in spine.orderBy("date_hour").collect()] == [22, 23, 0]
    ends = F.lit(dt.date(2023, 9, 1)), F.lit(dt.date(2023, 11, 12))
    found = spark.range(1).select(*[intervals_between(*ends, part) for part in ("day", "week", "month")]).first()
    assert tuple(found) == (72, 10, 2)


def test_group_by_the_first_columns(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 6), (1, 2, 7)], "a int, b int, v int")
    assert sorted(map(tuple, group_by_first(df, 2).agg(F.sum("v")).collect())) == [(1, 1, 11), (1, 2, 7)]


def test_row_checks_of_one_table_are_counted_in_one_pass(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (None, None)], "id long, s string")
    specs = [C.CheckSpec("id", lambda: df, violates=F.col("id").isNull()),
             C.CheckSpec("s", lambda: df, "warn", violates=F.col("s").isNull()),
             C.CheckSpec("unknown", lambda: df, violates=F.col("s") == "y"),  # null is no violation
             C.CheckSpec("rows", lambda: df, error_if=3)]
    status = C.run_checks(spark, specs)
    assert {tuple(r) for r in status.collect()} == {("id", 2, "error"), ("s", 2, "warn"), ("unknown", 0, "pass"),
                                                    ("rows", 3, "warn")}
    assert status._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
    empty = df.limit(0)
    assert C.run_checks(spark, [C.CheckSpec("e", lambda: empty, violates=F.col("id").isNull())]).first()["failures"] == 0
