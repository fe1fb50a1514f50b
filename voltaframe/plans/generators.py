"""Distinct generators over any period, from sketches stored per state and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A sketch has 2**SKETCH_BITS registers of a byte, which errs by some 1.6 %; small counts are nearly exact.
SKETCH_BITS = 12


def generator_sketches(staged: DataFrame) -> DataFrame:
    """One mergeable sketch of the generator ids per state and month."""
    return staged.groupBy("state", "report_month_start").agg(
        F.hll_sketch_agg("generator_composite_id", F.lit(SKETCH_BITS)).alias("generators"))


def _estimate(sketches: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")


def generators_between(sketches: DataFrame, first_month, last_month) -> DataFrame:
    """About how many different generators reported per state from ``first_month`` to ``last_month``."""
    return (sketches.filter(F.col("report_month_start").between(F.lit(first_month), F.lit(last_month)))
            .groupBy("state").agg(_estimate("generators").alias("approx_generators")))


def rolling_generators(sketches: DataFrame, months: int = 12) -> DataFrame:
    """The same per state and month, over the ``months`` that end with it.

    Each stored sketch is handed to the months whose period holds it, which
    costs ``months`` small rows and no window.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    counted = (sketches.select("state", "report_month_start", "generators", ahead.alias("_ahead"))
               .select("state", F.add_months("report_month_start", F.col("_ahead")).alias("report_month_start"),
                       "generators", (F.col("_ahead") == 0).alias("_own")))
    return (counted.groupBy("state", "report_month_start")
            .agg(_estimate("generators").alias("approx_generators"), F.bool_or("_own").alias("_reported"))
            .filter("_reported").drop("_reported"))
