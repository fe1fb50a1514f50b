"""Streaming reads of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaframe.sources.schemas import SOURCES


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: the single file ``<name>.parquet``, or
    the part files when ``<name>.parquet`` is a folder (new parts arrive as batches)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(SOURCES[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        # a file cannot be a stream source itself: stream its folder, this file only
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def read_stream_parts(spark: SparkSession, parts_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder holding the Parquet parts of table ``name``."""
    reader = spark.readStream.schema(SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(parts_dir)
