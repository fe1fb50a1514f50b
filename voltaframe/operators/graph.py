"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.session import stored


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``upward`` looks at all neighbours and moves the larger ones; otherwise
    only the smaller neighbours are looked at, and moved with the node.
    """
    if upward:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a")
    if upward:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates the two star steps, which keep what is connected and shorten
    the paths, until nothing moves.  The number of steps grows with the
    logarithm of the longest path; links only ever get fewer.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before, now = None, state(links)
    while now != before and now[0]:
        links = stored(_star(_star(links, upward=True), upward=False), "links")
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
