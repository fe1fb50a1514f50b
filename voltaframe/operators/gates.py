"""Rows that are checked while they are landed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation

from voltaframe.operators.checks import status_of
from voltaframe.sources.landing import TableStore


@dataclass
class GateCheck:
    """A count over the rows that pass the gate, and when it is an error or a warning, such as ``"> 0"``."""
    name: str
    counted: Column
    error_if: str | None = None
    warn_if: str | None = None


def land_through_gate(store: TableStore, table: str, rows: DataFrame, checks: list[GateCheck],
                      status_table: str = "gate_status") -> DataFrame:
    """Land ``rows`` as ``table`` and count every check on the way, so they are read once.

    Returns ``check_name, counted, status``, landed as ``status_table``.  The
    checked rows are a table of their own, and what is built next can read
    exactly these rows.  Columns whose names begin with ``_`` serve the checks
    and are not landed.
    """
    seen = Observation()
    observed = rows.observe(seen, *[check.counted.cast("long").alias(check.name) for check in checks])
    store.replace(table, observed.select(*[c for c in rows.columns if not c.startswith("_")]))
    counts, spark = seen.get, store.spark
    results = None
    for check in checks:
        severity = "warn" if check.error_if is None else "error"
        row = spark.createDataFrame([(check.name, counts[check.name])], "check_name string, counted long")
        row = row.withColumn("status", status_of(row["counted"], severity, check.error_if or 0, check.warn_if or "< 0"))
        results = row if results is None else results.unionByName(row)
    return store.replace(status_table, results.coalesce(1))
