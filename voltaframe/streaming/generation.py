"""Streaming generation jobs: per-plant monthly totals, latest month per state, watermarked totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.sources.landing import TableStore
from voltaframe.streaming.sinks import KeyedUpsertSink


def _run(agg: DataFrame, sink: KeyedUpsertSink, checkpoint: str):
    query = (agg.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.read()


def plant_month_totals(stream: DataFrame) -> DataFrame:
    """Running (plant, month) totals of non-negative generation; late rows still count."""
    kept = stream.filter(F.col("net_generation_mwh").isNotNull()
                         & (F.col("net_generation_mwh") >= 0))
    return (kept.groupBy("plant_id_eia", "report_date")
            .agg(F.sum("net_generation_mwh").alias("net_generation_mwh"),
                 F.count(F.lit(1)).alias("record_count")))


def run_plant_month_totals(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Process all available rows into the keyed totals table and return it."""
    agg = plant_month_totals(stream)
    sink = KeyedUpsertSink(store, "plant_month_totals", ["plant_id_eia", "report_date"], agg.schema)
    return _run(agg, sink, checkpoint)


def latest_by_state(stream: DataFrame, plants: DataFrame) -> DataFrame:
    """Greatest report date per plant state (stream-static join; NULL state is a group)."""
    placed = stream.select("plant_id_eia", "report_date").join(
        plants.select("plant_id_eia", "state"), "plant_id_eia", "left")
    return placed.groupBy("state").agg(F.max("report_date").alias("latest_report_date"))


def run_latest_by_state(stream: DataFrame, plants: DataFrame, store: TableStore,
                        checkpoint: str) -> DataFrame:
    agg = latest_by_state(stream, plants)
    sink = KeyedUpsertSink(store, "latest_by_state", ["state"], agg.schema)
    return _run(agg, sink, checkpoint)


def monthly_totals_with_watermark(stream: DataFrame, lateness: str = "62 days") -> DataFrame:
    """Total generation per report month, closed once the watermark passes the month.

    The event time is the month start; a month's total is emitted once the
    latest month seen is more than ``lateness`` past it, and reports for a
    month that is already closed are dropped.
    """
    kept = stream.filter(F.col("net_generation_mwh").isNotNull()
                         & (F.col("net_generation_mwh") >= 0))
    timed = kept.withColumn("month_start",
                            F.trunc("report_date", "month").cast("timestamp"))
    return (timed.withWatermark("month_start", lateness)
            .groupBy("month_start")
            .agg(F.sum("net_generation_mwh").alias("net_generation_mwh"),
                 F.count(F.lit(1)).alias("record_count")))


def run_monthly_totals_with_watermark(stream: DataFrame, out_dir: str, checkpoint: str,
                                      lateness: str = "62 days") -> None:
    """Append closed months to a Parquet folder (the file sink is exactly-once)."""
    query = (monthly_totals_with_watermark(stream, lateness)
             .withColumn("report_month", F.col("month_start").cast("date")).drop("month_start")
             .writeStream.outputMode("append").format("parquet")
             .option("path", out_dir).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
