"""Dense surrogate ids 1..n in a stated order without a single-task window.

The rows are range-partitioned and sorted on the order columns, the sorted
copy is checkpointed so every later read sees the same partitions, and each
row's id is its partition's offset (a running total over one count per
partition, a table as small as the partition count) plus its position inside
the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.session import checkpoint_root


def dense_ids(df: DataFrame, order: list[Column], id_col: str = "id",
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n without gaps in ``order`` (ties in any order)."""
    spark = df.sparkSession
    checkpoint_root(spark)  # the sorted copy is checkpointed to the shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # ties are ordered by a hash of the row and its input position, so a value
    # shared by many rows spreads over several range partitions
    tiebreak = [F.xxhash64(*[F.col(c) for c in df.columns]).alias("_h"),
                F.monotonically_increasing_id().alias("_in")]
    keyed = df.select("*", *tiebreak)
    full_order = list(order) + [F.col("_h"), F.col("_in")]
    sorted_rows = (keyed.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
                   .drop("_h", "_in")
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id())
                   .checkpoint())
    # monotonically_increasing_id packs the partition id in the upper bits and
    # the row's position within the partition in the lower 33 bits.
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    # one row per partition: its size is bounded by the partition count
    return (sorted_rows.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, F.col("_offset") + local + 1)
            .drop("_pid", "_mono", "_offset"))
