"""Small helpers shared by the corpus operators: Arrow batches, fresh column names, totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


#: Rows handed to a batch function at once; keeps a task's memory flat whatever the partition's size.
BATCH_ROWS = 512


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``fn`` to small Arrow batches of ``df``; it returns one list per column of ``schema``."""
    struct = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                out = fn(batch.slice(start, BATCH_ROWS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, struct)


def filter_batches(df: DataFrame, keep: Callable[[pa.RecordBatch], list[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``keep`` says True, with every column as it was and no shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                yield part.filter(pa.array(keep(part), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def as_texts(column: pa.Array) -> list[str]:
    """A text column as strings; null becomes empty."""
    return [x or "" for x in column.to_pylist()]


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def totals(df: DataFrame, fn: Callable[[pa.RecordBatch], np.ndarray], length: int, kind: str = "long") -> np.ndarray:
    """The sum of the arrays that ``fn`` makes of the Arrow batches of ``df``.

    All are ``length`` long whatever the table's size, and each task adds up its
    own before Spark adds up the tasks', so one short array reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((fn(batch) for batch in batches if batch.num_rows), np.zeros(length, "i8" if kind == "long" else "f8"))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "total"])

    sums = df.mapInArrow(add, f"at long, total {kind}").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(length, "i8" if kind == "long" else "f8")
    out[sums["at"].to_numpy("i8")] = sums["total"]
    return out


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists without nulls as one row each."""
    values = np.asarray(column.flatten())
    return values.reshape(len(column), -1)


def is_finite_vector(values: Column) -> Column:
    """Whether an array column holds at least one number, and no null, infinite or undefined one."""
    return F.coalesce((F.size(values) > 0) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
