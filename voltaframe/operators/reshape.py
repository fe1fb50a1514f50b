"""Reshaping and set operators: pivot, unpivot, star, aligned union, de-duplication, spines."""

from __future__ import annotations

import datetime as dt
import operator
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaframe.functions.text import slugify_text

COMPARISONS = {"=": operator.eq, "!=": operator.ne, "<": operator.lt,
               ">": operator.gt, "<=": operator.le, ">=": operator.ge}
_AGG = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}
_AGG_DISTINCT = {"sum": F.sum_distinct, "max": F.max, "min": F.min, "count": F.count_distinct,
                 "avg": lambda c: F.sum_distinct(c) / F.count_distinct(c)}


def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Iterable,
          agg: str = "sum", cmp: str = "=", prefix: str = "", suffix: str = "",
          then_value=1, else_value=0, quote_identifiers: bool = False,
          distinct: bool = False) -> DataFrame:
    """One conditional aggregate per value: ``agg(case when column cmp value then 1 else 0)``.

    Unlike ``groupBy().pivot()``, a value with no rows gives ``else_value``
    aggregated (0 for counts) rather than NULL.  Column names are
    prefix + value + suffix, slugified unless ``quote_identifiers``.
    ``then_value`` may be a column; ``distinct`` aggregates each of its values once.
    """
    aggregate = (_AGG_DISTINCT if distinct else _AGG)[agg]
    col = F.col(column)
    exprs = []
    for v in values:
        name = f"{prefix}{v}{suffix}"
        alias = name if quote_identifiers else slugify_text(name)
        exprs.append(aggregate(F.when(COMPARISONS[cmp](col, F.lit(v)), F.lit(then_value))
                               .otherwise(F.lit(else_value))).alias(alias))
    return df.groupBy(*group_by).agg(*exprs)


def unpivot(df: DataFrame, exclude: Sequence[str] = (), remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value",
            cast_to: str = "string") -> DataFrame:
    """Columns to rows: one row per kept column with its name and value cast to ``cast_to``.

    ``exclude`` columns are carried on every row, ``remove`` columns dropped;
    both are matched case-insensitively.  NULL values are kept.
    """
    ex = {c.lower() for c in exclude}
    rm = {c.lower() for c in remove}
    carried = [c for c in df.columns if c.lower() in ex]
    melted = [c for c in df.columns if c.lower() not in ex and c.lower() not in rm]
    cast = df.select(*carried, *[F.col(c).cast(cast_to).alias(c) for c in melted])
    return cast.unpivot(carried, melted, field_name, value_name)


def filtered_columns(df: DataFrame, except_: Sequence[str] = ()) -> list[str]:
    """Column names of ``df`` without ``except_`` (matched case-insensitively), in order."""
    ex = {c.lower() for c in except_}
    return [c for c in df.columns if c.lower() not in ex]


def star(df: DataFrame, except_: Sequence[str] = (), prefix: str = "",
         suffix: str = "") -> DataFrame:
    """All columns except ``except_`` (case-insensitive), renamed prefix + name + suffix."""
    ex = {c.lower() for c in except_}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}")
                       for c in df.columns if c.lower() not in ex])


def union_relations(relations: Sequence[tuple[str, DataFrame]],
                    source_column_name: str | None = "source_relation",
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    column_override: dict[str, str] | None = None,
                    where: str | None = None) -> DataFrame:
    """Bag union of relations aligned on the union of their columns.

    Columns match by name case-insensitively in first-seen order; a column a
    relation lacks is NULL of the column's type; ``include`` xor ``exclude``
    narrows the set; ``source_column_name`` (if not None) names each row's
    relation.  ``where`` filters every relation by its own columns first.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    if not relations:
        raise ValueError("no relations to union")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    names: dict[str, str] = {}
    for _, df in relations:
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(key)
                names[key] = f.name
                types[key] = f.dataType
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for rel_name, df in relations:
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols = []
        for key in order:
            target = override.get(key) or types[key]
            src = F.col(present[key]) if key in present else F.lit(None)
            cols.append(src.cast(target).alias(names[key]))
        if source_column_name:
            cols.append(F.lit(rel_name).alias(source_column_name))
        parts.append((df.where(where) if where else df).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deduplicate(df: DataFrame, partition_by: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One row per ``partition_by`` key (NULLs equal), the one greatest in ``prefer`` order.

    ``prefer`` lists expressions compared in turn, larger first (NULL counts
    as smallest).  Remaining ties are broken by the other columns, so the
    result is deterministic.  This is a grouped max over a struct: it is
    combined map-side, so a key holding most rows never lands in one task.
    """
    keys = list(partition_by)
    rest = [c for c in df.columns if c not in keys]
    ranks = [p.alias(f"_r{i}") for i, p in enumerate(prefer)]
    best = F.max(F.struct(*ranks, *[F.col(c) for c in rest])).alias("_b")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest])
            .select(*df.columns))


def deduplicate_ordered(df: DataFrame, partition_by: Sequence[str],
                        order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order_by`` (any sort orders, NULL placement stated).

    A window per key: use :func:`deduplicate` when one key may hold a large
    share of the rows, since a window sorts each key's rows in one task.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .drop("_rn"))


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..upper_bound as ``generated_number``."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).withColumnRenamed("id", "generated_number")


_STEPS = {"hour": "1 hour", "day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months",
          "year": "1 year"}


def intervals_between(start: Column, end: Column, datepart: str = "day") -> Column:
    """Whole periods from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff(datepart.upper(), start, end)


def spine_between(start: Column, end: Column, datepart: str = "month",
                  name: str = "date_month") -> Column:
    """Array of period starts from ``start`` up to but excluding ``end``."""
    step = F.expr(f"interval {_STEPS[datepart]}")
    seq = F.sequence(start, end, step)
    return F.filter(seq, lambda d: d < end).alias(name)


def date_spine(spark: SparkSession, datepart: str, start: dt.date, end: dt.date,
               name: str | None = None) -> DataFrame:
    """Period starts from ``start`` (included) to ``end`` (excluded); hours need timestamps."""
    name = name or f"date_{datepart}"
    row = spark.range(1).select(F.lit(start).alias("_s"), F.lit(end).alias("_e"))
    return row.select(F.explode(spine_between(F.col("_s"), F.col("_e"), datepart)).alias(name))


def group_by_first(df: DataFrame, n: int):
    """Group by the first ``n`` columns."""
    return df.groupBy(*df.columns[:n])
