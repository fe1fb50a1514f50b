"""Streaming forecast landing: keep the first row per key by workbook position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.sources import workbook
from voltaframe.sources.landing import TableStore
from voltaframe.streaming.sinks import KeyedUpsertSink


def first_rows(stream: DataFrame, sheets: DataFrame) -> DataFrame:
    """Running first accepted row per pk; a row earlier in the workbook replaces a held later one."""
    checked = workbook.validate_rows(stream, sheets)
    return workbook.first_per_key(checked.filter(F.col("reason").isNull()))


def run_forecast_upsert(stream: DataFrame, sheets: DataFrame, store: TableStore,
                        checkpoint: str) -> DataFrame:
    rows = first_rows(stream, sheets)
    sink = KeyedUpsertSink(store, "forecasts", ["pk"], rows.schema)
    query = (rows.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.read().select(*workbook.FORECAST_COLUMNS)
