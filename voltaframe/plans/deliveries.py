"""Generation reports as they are delivered: totals with a revision log, and how complete recent months are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.sources.landing import TableStore
from voltaframe.streaming.sinks import KeyedUpsertSink

MONTH_KEYS = ["state", "report_month_start"]
LOG = "delivery_log"


def _valid(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(F.col("net_generation_mwh") >= 0).withColumn("report_month_start", F.trunc("report_date", "month"))


def _revisions(pending: DataFrame, plants: DataFrame, log: DataFrame | None) -> DataFrame:
    """What each pending delivery adds to each state and month that it touches, on top of the log."""
    added = (_valid(pending).join(plants.select("plant_id_eia", "state"), "plant_id_eia", "left")
             .groupBy("delivered_on", *MONTH_KEYS)
             .agg(F.count(F.lit(1)).alias("reports_added"), F.sum("net_generation_mwh").alias("_added")))
    if log is None:
        added = added.withColumn("_stored", F.lit(None).cast("double"))
    else:
        stored = log.groupBy(*[F.col(k).alias(f"_{k}") for k in MONTH_KEYS]).agg(
            F.max_by("total_after_mwh", "delivered_on").alias("_stored"))
        added = added.join(stored, F.col("state").eqNullSafe(F.col("_state"))
                           & (F.col("report_month_start") == F.col("_report_month_start")), "left")
    # one row per delivery of a state's month, so the windows are short
    before = F.sum("_added").over(Window.partitionBy(*MONTH_KEYS).orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1))
    total_before = F.when(before.isNotNull() | F.col("_stored").isNotNull(),
                          F.coalesce(before, F.lit(0.0)) + F.coalesce("_stored", F.lit(0.0)))
    return added.select("delivered_on", *MONTH_KEYS, "reports_added", total_before.alias("total_before_mwh"),
                        (F.coalesce(total_before, F.lit(0.0)) + F.col("_added")).alias("total_after_mwh"))


def monthly_totals(store: TableStore) -> KeyedUpsertSink:
    """The stored total of each state and month."""
    schema = store.spark.createDataFrame([], "state string, report_month_start date, total_mwh double").schema
    return KeyedUpsertSink(store, "state_month_totals", MONTH_KEYS, schema)


def apply_deliveries(deliveries: DataFrame, plants: DataFrame, store: TableStore) -> DataFrame:
    """Bring the stored totals up to the newest delivery and return the whole revision log.

    Deliveries already in the log are skipped, and the others are applied in
    one pass that gives what applying them one after the other would give.  Only
    months that they touch are written again.  The log is written last and the
    totals follow from it, so a run that stops half-way can simply be repeated.
    A delivery older than one already applied is an error, since the log could no
    longer tell the totals before and after it.
    """
    log = store.read(LOG) if store.exists(LOG) else None
    pending = deliveries
    if log is not None:
        applied = log.select("delivered_on").distinct()
        pending = deliveries.join(applied, "delivered_on", "left_anti")
        newest = log.agg(F.max("delivered_on")).first()[0]
        if newest is not None and not _valid(pending).filter(F.col("delivered_on") < F.lit(newest)).isEmpty():
            raise ValueError(f"a delivery older than {newest} has not been applied")
    revisions = store.replace("pending_revisions", _revisions(pending, plants, log))
    if log is None or not revisions.isEmpty():
        runs = len(store.folders(monthly_totals(store).path))
        monthly_totals(store)(revisions.groupBy(*MONTH_KEYS).agg(
            F.max_by("total_after_mwh", "delivered_on").alias("total_mwh")), runs)
        store.append(LOG, revisions)
    return store.read(LOG)


def _months_since(later: Column, earlier: Column) -> Column:
    return F.greatest((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier), F.lit(0))


def complete_recent_months(deliveries: DataFrame) -> DataFrame:
    """Expected full generation per energy source and month, from how earlier months filled up after their end.

    For every age in months, the growth to the next age is taken over all
    months that are old enough, and a young month is multiplied by the growth
    still ahead of it.  All steps work on sums per source, month and age, whose
    number doesn't depend on the number of reports.
    """
    newest = deliveries.select(F.max("delivered_on")).scalar()
    source, month = "energy_source_code", F.col("report_month_start")
    by_age = (_valid(deliveries).groupBy(source, "report_month_start", _months_since(F.col("delivered_on"), month).alias("age"))
              .agg(F.sum("net_generation_mwh").alias("mwh")))
    months = (by_age.groupBy(source, "report_month_start").agg(F.collect_list(F.struct("age", "mwh")).alias("parts"))
              .withColumn("oldest", _months_since(newest, month)))

    def reported(age: Column) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda total, part: total + F.when(part["age"] <= age, part["mwh"]).otherwise(0.0))

    steps = (months.filter("oldest > 0").select(source, "parts", F.explode(F.sequence(F.lit(0), F.col("oldest") - 1)).alias("age"))
             .groupBy(source, "age").agg(F.sum(reported(F.col("age"))).alias("now"), F.sum(reported(F.col("age") + 1)).alias("next")))
    growth = steps.groupBy(F.col(source).alias("_source")).agg(F.collect_list(F.struct(
        "age", F.when(F.col("now") == 0, 1.0).otherwise(F.col("next") / F.nullif("now", F.lit(0.0))).alias("factor"))).alias("growth"))
    ahead = F.aggregate(F.array_sort(F.coalesce("growth", F.array().cast("array<struct<age:int,factor:double>>"))), F.lit(1.0),
                        lambda total, step: total * F.when(step["age"] >= F.col("oldest"), step["factor"]).otherwise(1.0))
    return (months.join(growth, F.col(source).eqNullSafe(F.col("_source")), "left")
            .select(source, "report_month_start", reported(F.col("oldest")).alias("reported_mwh"), ahead.alias("_ahead"))
            .select(source, "report_month_start", "reported_mwh", (F.col("reported_mwh") * F.col("_ahead")).alias("expected_mwh"))
            .withColumn("completeness", F.col("reported_mwh") / F.nullif("expected_mwh", F.lit(0.0))))
