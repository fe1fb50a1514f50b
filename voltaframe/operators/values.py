"""Value lookups and catalogue-driven table discovery."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def column_values_ranked(df: DataFrame, column: str, where: str | None = None,
                         order_by: Column | None = None, descending: bool = True) -> DataFrame:
    """Distinct non-NULL values by row count descending (ties by value), with position.

    ``order_by`` ranks them by another aggregate of their rows, such as ``F.min("report_date")``.

    The per-value counts are a grouped aggregate; positions come from
    range-partitioned dense ids, so a high-cardinality column is never ranked
    in one task.
    """
    from voltaframe.operators.ids import dense_ids
    src = df.filter(where) if where else df
    counts = (src.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n_records"),
                   (F.count(F.lit(1)) if order_by is None else order_by).alias("_rank")))
    rank = F.col("_rank").desc() if descending else F.col("_rank").asc()
    ranked = dense_ids(counts, [rank, F.col(column).asc()], "position")
    return ranked.select(column, F.col("position").cast("int").alias("position"), "n_records")


def single_value(df: DataFrame, default: Any = None) -> Any:
    """First column of the first row, or ``default`` when there is no row."""
    rows = df.limit(1).collect()
    return rows[0][0] if rows else default


def like_to_regex(pattern: str, underscore_literal: bool = True) -> str:
    """SQL LIKE pattern as an anchored regex; '%' matches any text."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_" and not underscore_literal:
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def relations_by_pattern(spark: SparkSession, table_pattern: str,
                         exclude: str | None = None, database: str | None = None,
                         among: list[str] | None = None) -> list[str]:
    """Names of catalogue tables and views matching a LIKE pattern (case-insensitive), sorted.

    ``among`` narrows the search to the given names (for example the input
    tables registered by a job).
    """
    rx = re.compile(like_to_regex(table_pattern.lower()))
    ex = re.compile(like_to_regex(exclude.lower())) if exclude else None
    allowed = {n.lower() for n in among} if among is not None else None
    return sorted({t.name for t in spark.catalog.listTables(database)
                   if rx.match(t.name.lower()) and not (ex and ex.match(t.name.lower()))
                   and (allowed is None or t.name.lower() in allowed)})


def relations_by_prefix(spark: SparkSession, prefix: str, exclude: str | None = None,
                        database: str | None = None) -> list[str]:
    """Catalogue tables whose name starts with ``prefix`` ('_' is a literal underscore)."""
    return relations_by_pattern(spark, prefix + "%", exclude, database)
