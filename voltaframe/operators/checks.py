"""Data checks: each returns the violating rows as a DataFrame.

A check passes when it returns no rows (or fewer than its thresholds
allow); :func:`run_checks` counts the rows of many checks and gives each a
pass / warn / error status.  To check part of a table, pass ``df.where(...)``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaframe.operators.reshape import COMPARISONS, filtered_columns


def _cond(df: DataFrame, where: str | None) -> DataFrame:
    return df.filter(where) if where else df


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True, where: str | None = None) -> DataFrame:
    """Rows whose value lies outside [min, max] (open bounds when not inclusive); NULL passes."""
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= min_value) if inclusive else (c > min_value))
    if max_value is not None:
        ok = ok & ((c <= max_value) if inclusive else (c < max_value))
    return _cond(df, where).filter(~ok)


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their row counts (``n_records``)."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values that are in the forbidden list."""
    return df.select(column).filter(F.col(column).isin(list(values))).distinct()


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the whole table) where ``column`` is never non-NULL."""
    if not group_by:
        agg = df.agg(F.count(column).alias("non_null_count"))
        return agg.filter(F.col("non_null_count") == 0)
    return (df.groupBy(*group_by).agg(F.count(column).alias("non_null_count"))
            .filter(F.col("non_null_count") == 0))


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values of ``column`` are all equal (exactly one distinct value)."""
    agg = F.count_distinct(column).alias("_n")
    grouped = df.groupBy(*group_by).agg(agg) if group_by else df.agg(agg)
    return grouped.filter(F.col("_n") == 1).drop("_n")


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose text (trimmed of spaces by default) is the empty string; NULL passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.filter(c == "")


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values is outside [at_least, at_most]."""
    share = (F.count(column) / F.count(F.lit(1))).alias("not_null_proportion")
    grouped = df.groupBy(*group_by).agg(share) if group_by else df.agg(share)
    return grouped.filter((F.col("not_null_proportion") < at_least)
                          | (F.col("not_null_proportion") > at_most))


def expression_is_true(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where the expression is false; a NULL result passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.filter(~F.coalesce(e, F.lit(True)))


def columns_equal(df: DataFrame, actual: Column, expected: Column) -> DataFrame:
    """Rows where two expressions differ (NULL on either side passes)."""
    return df.filter(actual != expected)


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key combinations (NULLs equal) with more than one row, with ``n_records``."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with ``n_records``."""
    return unique_combination(df.filter(F.col(column).isNotNull()), [column])


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def relationships_where(df: DataFrame, column: str, to: DataFrame, field_name: str,
                        from_condition: str | None = None,
                        to_condition: str | None = None) -> DataFrame:
    """Rows whose non-NULL key matches no non-NULL key of ``to`` (duplicates kept)."""
    left = _cond(df, from_condition).filter(F.col(column).isNotNull())
    right = (_cond(to, to_condition).filter(F.col(field_name).isNotNull())
             .select(F.col(field_name).alias("_to_key")).distinct())
    return left.join(right, F.col(column) == F.col("_to_key"), "left_anti")


def _counts(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    keys = list(group_by) or [F.lit(1).alias("_all")]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def equal_rowcount(df: DataFrame, other: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ; a group on one side only counts 0 on the other."""
    keys = list(group_by) or ["_all"]
    a, b = _counts(df, group_by, "model_rows"), _counts(other, group_by, "compare_rows")
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    joined = a.join(b, cond, "full_outer")
    out = joined.select(*[F.coalesce(a[k], b[k]).alias(k) for k in keys],
                        F.coalesce("model_rows", F.lit(0)).alias("model_rows"),
                        F.coalesce("compare_rows", F.lit(0)).alias("compare_rows"))
    out = out.withColumn("difference", F.abs(F.col("model_rows") - F.col("compare_rows")))
    out = out.filter(F.col("difference") != 0)
    return out.drop("_all") if not group_by else out


def fewer_rows_than(df: DataFrame, other: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups present on both sides where ``df`` does not have fewer rows than ``other``."""
    keys = list(group_by) or ["_all"]
    a, b = _counts(df, group_by, "model_rows"), _counts(other, group_by, "compare_rows")
    out = a.join(b, keys).filter(F.col("model_rows") >= F.col("compare_rows"))
    return out.drop("_all") if not group_by else out


def cardinality_equality(df: DataFrame, column: str, to: DataFrame, field_name: str) -> DataFrame:
    """(value, count) pairs present on one side only, tagged model_only / to_only."""
    a = df.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("num_rows"))
    b = to.groupBy(F.col(field_name).alias(column)).agg(F.count(F.lit(1)).alias("num_rows"))
    return one_sided(_both(a, b, [column, "num_rows"]), "_in_a", [column, "num_rows"], "side", "model_only", "to_only")


def _both(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of both sides, with ``_in_a`` for those of the first."""
    return a.select(*columns, F.lit(True).alias("_in_a")).unionByName(b.select(*columns, F.lit(False).alias("_in_a")))


def one_sided(both: DataFrame, in_a: str, columns: Sequence[str], tag: str, only_a: str, only_b: str) -> DataFrame:
    """Distinct rows found on one side only (NULLs equal), tagged; the column ``in_a`` tells the side of a row."""
    sides = both.groupBy(*columns).agg(F.bool_and(in_a).alias("_a"), F.bool_or(in_a).alias("_any_a"))
    return (sides.filter(F.col("_a") == F.col("_any_a"))
            .select(F.when(F.col("_a"), only_a).otherwise(only_b).alias(tag), *columns))


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None,
             tag: str = "which_diff", strict: bool = False,
             precision: int | None = None,
             exclude_columns: Sequence[str] = ()) -> DataFrame:
    """Difference both ways (NULLs equal), tagged a_minus_b / b_minus_a.

    Set semantics by default (repeats ignored); ``strict`` compares bags, so
    a row repeated a different number of times is reported.  ``precision``
    rounds floating columns before comparing.  Name the columns to compare or
    those to leave out (``exclude_columns``), not both.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    cols = list(compare_columns or filtered_columns(a, exclude_columns))
    others = list(compare_columns or filtered_columns(b, exclude_columns))
    if sorted(c.lower() for c in cols) != sorted(c.lower() for c in others):
        raise ValueError("compared relations have different columns")
    x, y = a.select(*cols), b.select(*cols)
    if precision is not None:
        def rounded(df):
            return df.select(*[F.round(c, precision).alias(c)
                               if dict(df.dtypes)[c] in ("double", "float") else F.col(c)
                               for c in cols])
        x, y = rounded(x), rounded(y)
    if strict:
        return (x.exceptAll(y).select(F.lit("a_minus_b").alias(tag), *cols)
                .unionByName(y.exceptAll(x).select(F.lit("b_minus_a").alias(tag), *cols)))
    return one_sided(_both(x, y, cols), "_in_a", cols, tag, "a_minus_b", "b_minus_a")


_GAPS = {"not_allowed": lambda u, n: u != n, "allowed": lambda u, n: u > n,
         "required": lambda u, n: u >= n}


def mutually_exclusive_ranges(df: DataFrame, lower: Column, upper: Column,
                              partition_by: Sequence[str], gaps: str = "allowed",
                              zero_length_range_allowed: bool = False,
                              split_by: Column | None = None) -> DataFrame:
    """Rows whose range overlaps the next one in its partition, or is empty or unbounded.

    Output: partition columns, lower_bound, upper_bound, next_lower_bound.
    ``split_by`` (non-decreasing along lower_bound, e.g. its year) splits one
    partition into sub-windows so a partition holding most rows is sorted by
    many tasks; the next bound across a split comes from a small per-split
    minimum table.
    """
    keys = list(partition_by)
    extra = [split_by.alias("_split")] if split_by is not None else []
    base = df.select(*keys, lower.alias("lower_bound"), upper.alias("upper_bound"), *extra)
    if split_by is None:
        w = Window.partitionBy(*keys).orderBy("lower_bound", "upper_bound")
        with_next = base.withColumn("next_lower_bound", F.lead("lower_bound").over(w))
    else:
        w = Window.partitionBy(*keys, "_split").orderBy("lower_bound", "upper_bound")
        firsts = base.groupBy(*keys, "_split").agg(F.min("lower_bound").alias("_first"))
        nxt = (firsts.withColumn("_following", F.lead("_first").over(
            Window.partitionBy(*keys).orderBy("_split")))
            .select(*[F.col(k).alias(f"_n_{k}") for k in keys],
                    F.col("_split").alias("_n_split"), "_following"))
        inner = base.withColumn("_in_split", F.lead("lower_bound").over(w))
        cond = _and([F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in keys]
                    + [F.col("_split") == F.col("_n_split")])
        with_next = (inner.join(nxt, cond, "left")
                     .select(*keys, "lower_bound", "upper_bound",
                             F.coalesce("_in_split", "_following").alias("next_lower_bound")))
    lo, up, nx = F.col("lower_bound"), F.col("upper_bound"), F.col("next_lower_bound")
    empty = (lo > up) if zero_length_range_allowed else (lo >= up)
    bad = (lo.isNull() | up.isNull() | empty | (nx.isNotNull() & _GAPS[gaps](up, nx)))
    return with_next.filter(bad).select(*keys, "lower_bound", "upper_bound", "next_lower_bound")


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def sequential_values(df: DataFrame, column: str, interval: int = 1,
                      group_by: Sequence[str] = (), previous_name: str | None = None,
                      split_by: Column | None = None) -> DataFrame:
    """Rows whose value is not the previous row's value plus ``interval`` (first row passes).

    ``split_by`` (non-decreasing in ``column``, e.g. its year) splits each group
    into sub-windows so a large group, or a check without ``group_by``, is
    sorted by many tasks; the previous value across a split comes from a small
    per-split maximum table.
    """
    prev = previous_name or f"previous_{column}"
    keys = list(group_by)
    if split_by is None:
        w = Window.partitionBy(*keys).orderBy(column)
        return (df.withColumn(prev, F.lag(column).over(w))
                .filter(F.col(prev).isNotNull() & (F.col(column) != F.col(prev) + interval)))
    base = df.withColumn("_split", split_by)
    inner = base.withColumn("_in_split", F.lag(column).over(
        Window.partitionBy(*keys, "_split").orderBy(column)))
    lasts = (base.groupBy(*keys, "_split").agg(F.max(column).alias("_last"))
             .withColumn("_before", F.lag("_last").over(
                 Window.partitionBy(*keys).orderBy("_split")))
             .select(*[F.col(k).alias(f"_n_{k}") for k in keys],
                     F.col("_split").alias("_n_split"), "_before"))
    cond = _and([F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in keys]
                + [F.col("_split") == F.col("_n_split")])
    joined = inner.join(lasts, cond, "left")
    out = joined.withColumn(prev, F.coalesce("_in_split", "_before"))
    return (out.filter(F.col(prev).isNotNull() & (F.col(column) != F.col(prev) + interval))
            .select(*df.columns, prev))


def recency(df: DataFrame, field_name: str, as_of, interval: str,
            group_by: Sequence[str] = (), most_recent: str = "most_recent",
            ignore_time_component: bool = False) -> DataFrame:
    """Groups whose latest ``field_name`` is before ``as_of - interval``; empty groups pass.

    ``ignore_time_component`` compares whole days.
    """
    threshold = F.lit(as_of) - F.expr(f"interval {interval}")
    latest = F.max(field_name)
    if ignore_time_component:
        threshold, latest = threshold.cast("date"), latest.cast("date")
    agg = latest.alias(most_recent)
    grouped = df.groupBy(*group_by).agg(agg) if group_by else df.agg(agg)
    return grouped.filter(F.col(most_recent) < threshold)


def column_set_differences(actual: Sequence[str], documented: Sequence[str]) -> list[tuple[str, str]]:
    """(COLUMN, issue) for documented-but-missing and present-but-undocumented names."""
    a = {c.upper() for c in actual}
    d = {c.upper() for c in documented}
    return ([(c, "missing") for c in sorted(d - a)]
            + [(c, "unexpected") for c in sorted(a - d)])


@dataclass
class CheckSpec:
    """A named check with its thresholds; ``build`` returns the violating rows.

    A threshold is the number of rows still allowed, or a comparison such as
    ``"< 1"`` that is true of a count to report.  A check that looks at single
    rows may give their condition as ``violates``; ``build`` then returns the
    whole table, and all such checks of one table are counted in one pass.  With
    ``group_by`` the condition is one on each group, made of aggregates, and the
    checks of one table with the same groups share a pass.
    """
    name: str
    build: Callable[[], DataFrame]
    severity: str = "error"
    error_if: int | str = 0
    warn_if: int | str = 0
    violates: Column | None = None
    group_by: tuple[str, ...] = ()


def _reached(failures: Column, threshold: int | str) -> Column:
    if isinstance(threshold, int):
        return failures > threshold
    parts = re.fullmatch(r"\s*(!=|<=|>=|=|<|>)\s*(\d+)\s*", threshold)
    if not parts:
        raise ValueError(f"not a comparison with a row count: {threshold!r}")
    return COMPARISONS[parts[1]](failures, int(parts[2]))


def status_of(failures: Column, severity: str, error_if: int | str, warn_if: int | str) -> Column:
    return (F.when(F.lit(severity == "error") & _reached(failures, error_if), "error")
            .when(_reached(failures, warn_if), "warn").otherwise("pass"))


def run_checks(spark: SparkSession, checks: Sequence[CheckSpec]) -> DataFrame:
    """(check_name, failures, status) per check.

    Every check's violating rows are counted by one distributed aggregate;
    the counts of all checks are stacked with a union, so the status table is
    one DataFrame with one row per check.
    """
    def result(spec: CheckSpec, failures: Column) -> list[Column]:
        return [F.lit(spec.name).alias("check_name"), failures.alias("failures"),
                status_of(failures, spec.severity, spec.error_if, spec.warn_if).alias("status")]

    parts, tables = [], {}
    for spec in checks:
        df = spec.build()
        if spec.violates is None:
            parts.append(df.agg(F.count(F.lit(1)).alias("failures")).select(*result(spec, F.col("failures"))))
        else:
            tables.setdefault((id(df), spec.group_by), (df, []))[1].append(spec)
    for (_, group_by), (df, specs) in tables.items():
        conditions = [spec.violates for spec in specs]
        if group_by:
            df = df.groupBy(*group_by).agg(*[c.alias(f"violates_{i}") for i, c in enumerate(conditions)])
            conditions = [F.col(f"violates_{i}") for i in range(len(specs))]
        counts = df.agg(*[F.count_if(c).alias(f"failures_{i}") for i, c in enumerate(conditions)])
        results = F.array(*[F.struct(*result(spec, F.col(f"failures_{i}"))) for i, spec in enumerate(specs)])
        parts.append(counts.select(F.inline(results)))
    return reduce(DataFrame.unionByName, parts)
