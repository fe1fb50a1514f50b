"""When plants ran and when data centers were listed, as unbroken periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.operators.runs import calendar_of, unbroken_runs


def plant_operating_periods(plant_months: DataFrame) -> DataFrame:
    """Unbroken periods of months in which a plant generated power.

    The calendar is every month that anyone reported, so a month without any
    report interrupts no plant.
    """
    running = plant_months.filter(F.col("net_generation_mwh") > 0)
    periods = unbroken_runs(running, calendar_of(plant_months, "report_month_start"), ["plant_id_eia"],
                            "report_month_start", ["net_generation_mwh"])
    return periods.select("plant_id_eia", F.col("first_point").alias("first_month"), F.col("last_point").alias("last_month"),
                          F.col("n_points").alias("running_months"), "net_generation_mwh",
                          F.col("next_point").isNull().alias("ongoing"))


def data_center_history(snapshots: DataFrame) -> DataFrame:
    """Periods in which successive snapshots list a data center, and the snapshot that no longer did.

    A data center is a name and an address; one that vanishes and returns has
    a row per period.
    """
    listed = snapshots.select("name", "address", "snapshot_ts").distinct()
    periods = unbroken_runs(listed, calendar_of(snapshots, "snapshot_ts"), ["name", "address"], "snapshot_ts")
    return periods.select("name", "address", F.col("first_point").alias("first_seen"), F.col("last_point").alias("last_seen"),
                          F.col("n_points").alias("snapshot_count"), F.col("next_point").alias("removed_at"))
