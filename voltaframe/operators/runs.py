"""Unbroken runs of rows along a shared calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_of(rows: DataFrame, point: str) -> DataFrame:
    """``point, place, next_point`` for every distinct non-NULL value of ``point``, numbered from 0 in order.

    The points are collected into one sorted array, so they must be few, such as months or snapshot times.
    """
    points = rows.agg(F.sort_array(F.collect_set(point)).alias("points"))
    return points.select(F.inline(F.transform("points", lambda p, i: F.struct(
        p.alias(point), i.alias("place"), F.get("points", i + 1).alias("next_point")))))


def unbroken_runs(rows: DataFrame, calendar: DataFrame, keys: Sequence[str], point: str,
                  sums: Sequence[str] = ()) -> DataFrame:
    """The longest runs of successive calendar points that each key has rows for.

    ``rows`` holds at most one row per key and point; NULL keys are equal.  One
    row per run: the keys, ``first_point, last_point, n_points``, the point that
    follows in the calendar (``next_point``, NULL at its end), and the sums of the
    columns ``sums``.  A point that is missing from the calendar breaks no run.
    """
    along = Window.partitionBy(*keys).orderBy("place")
    # within a run, places and row numbers grow alike
    placed = rows.join(calendar, point).withColumn("_run", F.col("place") - F.row_number().over(along))
    return placed.groupBy(*keys, "_run").agg(
        F.min(point).alias("first_point"), F.max(point).alias("last_point"), F.count(F.lit(1)).alias("n_points"),
        F.max_by("next_point", "place").alias("next_point"), *[F.sum(c).alias(c) for c in sums]).drop("_run")
