"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaframe.sources.schemas import SOURCES


def source_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(SOURCES[name]).parquet(source_path(tables_dir, name))


def read_raw_columns(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """Column names as stored in the file footer (used by the schema check)."""
    return spark.read.parquet(source_path(tables_dir, name)).columns


class Sources:
    """Lazy accessor for the input tables of one folder.

    ``Sources(spark, dir).generation_fuel`` is a DataFrame over the file with
    its declared schema; each access builds a fresh, lazy scan so Catalyst can
    prune columns and push filters per query.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.tables_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return self.table(name)
        raise AttributeError(name)

    def register_views(self, names=None) -> list[str]:
        """Register input tables as temporary views named after the table."""
        names = list(names or SOURCES)
        for n in names:
            self.table(n).createOrReplaceTempView(n)
        return names


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A CSV file or folder with a header row, typed by ``schema``; empty cells are NULL."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
