"""JSON feeds that are published together.

A publication writes every feed into a folder of its own and then replaces one
small table that names the current folder of each feed.  Readers go through that
table, so they see all feeds of one publication or all of the one before, and
an earlier publication stays readable for those who already opened it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.sources.landing import TableStore


class FeedFolder:
    """Feeds under ``root``, each a folder of JSON records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def publish(self, feeds: dict[str, DataFrame]) -> DataFrame:
        """Write the rows of each feed as JSON objects that keep NULL fields, then switch readers to them.

        Returns ``feed, record_count`` as found in the written files.
        """
        folder, counts = f"{self.store.root}/records/{uuid.uuid4().hex}", []
        for name, rows in feeds.items():
            record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), {"ignoreNullFields": "false"})
            rows.select(record.alias("record")).write.mode("errorifexists").text(f"{folder}/{name}")
            counts.append((name, f"{folder}/{name}", self.spark.read.text(f"{folder}/{name}").count()))
        current = self.spark.createDataFrame(counts, "feed string, folder string, record_count long").coalesce(1)
        return self.store.replace("current", current).select("feed", "record_count")

    def read(self, feed: str) -> DataFrame:
        """The records of a feed's current publication, one JSON text each."""
        found = self.store.read("current").filter(F.col("feed") == feed).first()
        if found is None:
            raise LookupError(f"no feed {feed!r} is published under {self.store.root}")
        return self.spark.read.text(found["folder"]).withColumnRenamed("value", "record")
