"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Vectors that lie close together see the pivots in nearly the same order.  The
vectors are dealt at random to shards of bounded size.  A shard draws pivots
among its vectors and keeps an inverted file per pivot: the place that the
pivot takes in the order of each vector, nearest first.  A query sums up, over
the files, how far its own places lie from those of each vector (the footrule
distance), and compares the best of them by their true distance.

How many are compared is found out when the shard is built: some of its own
vectors are looked up by full comparison, and enough candidates are taken to
hold nearly all of their true neighbours.  Queries stream through the shards in
small batches, so a task holds one shard and never all queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.llm.frames import is_finite_vector, matrix

NEAREST = 10
#: Pivots of a shard; vectors of which the order of all pivots is compared.
PIVOTS = 128
#: The share of true neighbours that the candidates of a shard must hold, over so many of its own vectors.
RECALL, CALIBRATED = 0.98, 64
#: Most bytes of a shard's vectors in double precision; smaller tables are dealt to shards of so many rows.
SHARD_BYTES, SHARD_ROWS = 256_000_000, 8_192


class PermutationIndex:
    """The inverted files of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        rng = np.random.default_rng(len(ids))
        self.pivots = vectors[rng.choice(len(vectors), min(PIVOTS, len(vectors)), replace=False)]
        self.files = np.ascontiguousarray(self.places(vectors).T)
        own = rng.choice(len(vectors), min(CALIBRATED, len(vectors)), replace=False)
        needed = []
        for i, places in zip(own, self.places(vectors[own]), strict=True):
            near = self.distances(vectors[i], slice(None))
            true = np.argpartition(near, min(k, len(near) - 1))[:k + 1]
            footrule = self.footrule(places)
            needed.append(np.searchsorted(np.sort(footrule), footrule[true], "right"))
        self.candidates = int(np.quantile(np.concatenate(needed), RECALL, method="higher"))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The place of each pivot in the order from near to far, one row per vector."""
        far = np.einsum("pd,pd->p", self.pivots, self.pivots) - 2 * vectors @ self.pivots.T
        out = np.empty(far.shape, "i2")
        np.put_along_axis(out, np.argsort(far, axis=1, kind="stable"), np.arange(far.shape[1], dtype="i2")[None], 1)
        return out

    def footrule(self, places: np.ndarray) -> np.ndarray:
        """The footrule distance of one order of pivots to that of every vector, summed over the inverted files."""
        total = np.zeros(len(self.ids), "i4")
        for file, place in zip(self.files, places, strict=True):
            total += np.abs(file - place)
        return total

    def distances(self, query: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
        return np.sqrt(((self.vectors[at] - query) ** 2).sum(axis=1))

    def search(self, query_id: int, query: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest other vectors found, nearest first, ties to the smaller id."""
        footrule = self.footrule(places)
        last = min(self.candidates, len(footrule)) - 1
        # equal vectors have equal orders, so all copies of a candidate come along
        at = np.flatnonzero((footrule <= np.partition(footrule, last)[last]) & (self.ids != query_id))
        ids, score = self.ids[at], self.distances(query, at)
        order = np.lexsort((ids, score))
        first = np.sort(np.unique(ids[order], return_index=True)[1])[:self.k]
        return ids[order][first], score[order][first]


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Cut sorted batches of ``size, shard, is_query, vec_id, embedding`` where one of the first three changes."""
    for batch in batches:
        keys = np.stack([np.asarray(batch.column(c).cast(pa.int64())) for c in range(3)], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if end > start:
                part = batch.slice(start, end - start)
                yield tuple(keys[start].tolist()), np.asarray(part.column(3)), matrix(part.column(4))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``vectors(vec_id, embedding)`` that meets ``is_query``.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id, rank,
    vec_id, score`` with the Euclidean distance in double precision as score,
    nearest first, ties to the smaller id, and fewer rows if there are fewer
    candidates.  Rows without an id and vectors that are null, empty or zero, or
    hold null or non-finite components, take no part; vectors are compared with
    those of their own length.  Rows with the same id count as one vector, whose
    nearest row decides.  An empty table gives an empty result, and other columns
    are not read.
    """
    values = F.col("embedding")
    usable = vectors.where(F.col("vec_id").isNotNull() & is_finite_vector(values) & F.exists(values, lambda x: x != 0)).select(
        F.size(values).alias("size"), F.col("vec_id").cast("long"), values.cast("array<double>").alias("embedding"))
    n_rows, n_values = usable.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_shards = max(1, -(-8 * n_values // SHARD_BYTES), min(vectors.sparkSession.sparkContext.defaultParallelism, n_rows // SHARD_ROWS))
    stored_rows = usable.select("size", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).alias("shard"),
                                F.lit(0).alias("is_query"), "vec_id", "embedding")
    queries = usable.where(is_query).select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))).alias("shard"),
                                            F.lit(1).alias("is_query"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for (*key, asked), ids, rows in runs(batches):
            if key != shard:
                shard, held, index = key, [], None
            if not asked:
                held.append((ids, rows))
            elif held:
                index = index or PermutationIndex(*map(np.concatenate, zip(*held, strict=True)), k)
                found = [index.search(i, q, p) for i, q, p in zip(ids, rows, index.places(rows), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]))], names=["query_id", "vec_id", "score"])

    found = (stored_rows.unionByName(queries).repartition(n_shards, "size", "shard")
             .sortWithinPartitions("size", "shard", "is_query").mapInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    # a query has at most k rows from each shard
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
