"""Timestamped snapshots of a table: append when non-empty, restore the newest."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_snapshot_ts(df: DataFrame, ts: dt.datetime) -> DataFrame:
    """Prefix the wall-clock snapshot time (no time zone is involved in the conversion)."""
    text = F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f"))
    return df.select(F.to_timestamp_ntz(text).alias("snapshot_ts"), *df.columns)


def append_snapshot(current: DataFrame, store_path: str, ts: dt.datetime) -> bool:
    """Append ``current`` to the snapshot store with ``snapshot_ts = ts`` if it has rows.

    Returns whether a snapshot was written.  Each snapshot lands in its own
    ``snapshot_ts=`` folder, so a restore reads only the newest one.
    """
    if current.isEmpty():
        return False
    (with_snapshot_ts(current, ts).write.mode("append")
     .partitionBy("snapshot_ts").parquet(store_path))
    return True


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the greatest ``snapshot_ts`` without that column (repeats kept).

    The greatest time is a scalar subquery, so the filter reaches the scan
    (and prunes ``snapshot_ts=`` folders of a partitioned store).
    """
    latest = snapshots.select(F.max("snapshot_ts")).scalar()
    return snapshots.filter(F.col("snapshot_ts") == latest).drop("snapshot_ts")


def two_newest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows of the two greatest ``snapshot_ts``, with ``is_newest`` in place of that column."""
    times = snapshots.select("snapshot_ts").distinct().orderBy(F.desc("snapshot_ts")).limit(2)
    bounds = times.select(F.struct(F.min("snapshot_ts").alias("previous"), F.max("snapshot_ts").alias("newest"))).scalar()
    return (snapshots.filter(F.col("snapshot_ts") >= bounds["previous"])
            .withColumn("is_newest", F.col("snapshot_ts") == bounds["newest"]).drop("snapshot_ts"))


def restore_into(store, table: str, snapshots: DataFrame) -> bool:
    """Replace ``table`` of ``store`` with the newest snapshot; False (table untouched) if none."""
    newest = newest_snapshot(snapshots)
    if newest.isEmpty():
        logging.getLogger(__name__).warning("no snapshot to restore %s from", table)
        return False
    store.replace(table, newest)
    logging.getLogger(__name__).info("restored %s from the newest snapshot", table)
    return True


def read_store(spark, store_path: str, schema) -> DataFrame:
    """The snapshot store with its declared schema (snapshot_ts first)."""
    cols = [f.name for f in schema.fields]
    df = spark.read.schema(schema).option("timestampNTZPartitionType", "true").parquet(store_path)
    return df.select(*cols)
