"""A keyed upsert sink for streaming aggregates.

Streaming aggregations in update mode emit, per micro-batch, the complete
new value of every key that changed.  :class:`KeyedUpsertSink` writes just
these rows, under the batch's epoch; a reader takes each key's row of its
newest epoch.  From time to time the table so far is written as a new base, and
readers open that and the epochs since.  A batch that is replayed after a failure writes the same rows
again, which changes nothing.  The aggregation state itself lives in the
query's checkpoint, so a restart, in this process or another, neither loses
nor double-counts rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaframe.sources.landing import TableStore


#: A new base is written after so many epochs, which bounds what a reader opens.
EPOCHS_PER_BASE = 64


class KeyedUpsertSink:
    """``foreachBatch`` target replacing rows of ``table`` by ``keys`` (NULL keys equal).

    A table belongs to one query checkpoint, whose epochs order its rows.
    """

    def __init__(self, store: TableStore, table: str, keys: list[str], schema: T.StructType):
        self.store = store
        self.path = f"{store.root}/{table}/epochs"
        self.bases = f"{store.root}/{table}/bases"
        self.keys = keys
        self.schema = schema

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/epoch={epoch_id}")
        if (epoch_id + 1) % EPOCHS_PER_BASE == 0:
            self.read().write.mode("errorifexists").parquet(f"{self.bases}/{epoch_id:012d}-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """The current table; empty before any row arrived."""
        spark = self.store.spark
        if not self.store.folders(self.path):
            return spark.createDataFrame([], self.schema)
        stored = spark.read.schema(T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType())])).parquet(self.path)
        bases = [b for b in self.store.folders(self.bases) if "_SUCCESS" in self.store.folders(f"{self.bases}/{b}")]
        if bases:
            through = int(bases[-1].split("-")[0])
            base = spark.read.schema(self.schema).parquet(f"{self.bases}/{bases[-1]}").withColumn("epoch", F.lit(through).cast("long"))
            stored = stored.filter(F.col("epoch") > through).unionByName(base)
        newest = stored.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.names), "epoch").alias("row"))
        return newest.select("row.*")
