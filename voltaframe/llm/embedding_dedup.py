"""Near-duplicate embeddings by navigable small-world graphs.

Equal vectors are one node.  Nodes are dealt at random to shards of bounded
size, and each shard gets a hierarchical navigable small-world graph.  Every
node queries every shard: a task loads one graph and streams blocks of nodes
through it.  The beam starts at the width at which a shard finds its own nodes,
and is widened while an audit against all nodes of the shard misses links.  A query that lands in a dense group, which no beam
would hold, is compared with the whole shard.  Links are verified in double
precision.  A block returns link counts and a spanning forest of its links,
never the links themselves, so a large group of near copies costs no more rows
than it has members.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.operators.graph import components
from voltaframe.session import stored


MIN_COSINE = 0.9
#: Most nodes of a shard's graph, and of a block of queries, on average; fewer if the vectors are longer than WIDTH.
SHARD_NODES, BLOCK_NODES, WIDTH = 60_000, 12_000, 512
#: Blocks that a graph serves each time it is loaded.
BLOCKS_A_LOAD = 4
#: Links per node on each level, the share of nodes that reach the next level, and the most nodes of the topmost level,
#: which has no links: a search meets all its nodes.
DEGREE, LEVEL_SHARE, TOP_NODES = 16, 1 / 16, 4_096
FIRST_BEAM, RECALL, AUDITED = 32, 0.98, 256
#: Samples of AUDITED queries that an audit draws at most in search of queries with links.
AUDIT_DRAWS = 8
#: Nodes that a search expands at once.
EXPANDED = 8
QUERIES_AT_ONCE = 512
#: A query that finds more links than this lies in a dense group, and is compared with the whole shard.
CROWDED = 8
#: By so much, at most, a cosine in single precision may fall short of the exact one.
ROUNDING = 1e-4


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def largest(scores: np.ndarray, k: int, groups_of: int = 16) -> np.ndarray:
    """Positions of the ``k`` largest scores of each row, best first."""
    rows, n = scores.shape
    n_groups = n // groups_of
    at = None
    if n_groups > 2 * k:
        # the k largest lie in the k groups with the largest maxima, or in the rest that fills no group
        maxima = scores[:, :n_groups * groups_of].reshape(rows, groups_of, n_groups).max(axis=1)
        group = np.argpartition(-maxima, k - 1, axis=1)[:, :k, None]
        rest = np.broadcast_to(np.arange(n_groups * groups_of, n), (rows, n % groups_of))
        at = np.concatenate([(group + n_groups * np.arange(groups_of)).reshape(rows, -1), rest], axis=1)
        scores = np.take_along_axis(scores, at, 1)
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    best = np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1), 1)
    return best if at is None else np.take_along_axis(at, best, 1)


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, least: float = MIN_COSINE, seed: int = 0):
        self.least, self.vectors = least, vectors.astype("f4")
        n, rng = len(vectors), np.random.default_rng(seed)
        height = np.floor(np.log(1 - rng.random(n)) / np.log(LEVEL_SHARE)).astype(int)
        height[0] = n  # one node at least is on every level
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # members, and their neighbours as node numbers
        self.top = np.arange(n)
        while not self.levels or len(self.top) > TOP_NODES:
            self.levels.append((self.top, self.neighbours(self.top, rng)))
            self.top = np.flatnonzero(height >= len(self.levels))
        self.beam = FIRST_BEAM
        own = np.linspace(0, n - 1, min(n, 4 * AUDITED)).astype(int)
        while self.beam < n and self.reached(own) < RECALL:
            self.beam *= 2

    def reached(self, own: np.ndarray) -> float:
        """The share of these nodes that a search for them finds, or whose dense group it finds."""
        found, cosine = self.search(self.vectors[own], self.beam)
        return np.mean((found == own[:, None]).any(axis=1) | ((cosine >= self.least).sum(axis=1) > CROWDED))

    def neighbours(self, members: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Near and diverse links of each member, with links back, and a few random ones that keep the graph connected."""
        v, n = self.vectors[members], len(members)
        k = min(n - 1, 2 * DEGREE)
        out = np.full((n, 2 * DEGREE + 2), -1)
        if k <= 0:
            return out
        for start in range(0, n, QUERIES_AT_ONCE):
            near = v[start:start + QUERIES_AT_ONCE] @ v.T
            rows = np.arange(len(near))
            near[rows, start + rows] = -2
            top = largest(near, k)
            to_node = np.take_along_axis(near, top, 1)
            between = np.einsum("bkd,bjd->bkj", v[top], v[top])
            chosen = np.zeros(top.shape, bool)
            for j in range(k):
                # a link is kept if no kept link is nearer to its end than the node itself
                hidden = (chosen & (between[:, j] > to_node[:, j, None])).any(axis=1)
                chosen[:, j] = ~hidden & (chosen.sum(axis=1) < DEGREE)
            out[start:start + len(near), :DEGREE] = np.where(chosen, top, -1)[
                rows[:, None], np.argsort(~chosen, axis=1, kind="stable")[:, :DEGREE]] if k >= DEGREE else np.pad(
                np.where(chosen, top, -1), ((0, 0), (0, DEGREE - k)), constant_values=-1)
        source, slot = np.nonzero(out[:, :DEGREE] >= 0)
        target = out[source, slot]
        order = np.lexsort((rng.random(len(target)), target))
        source, target = source[order], target[order]
        nth = np.arange(len(target)) - np.searchsorted(target, target)
        fits = nth < DEGREE
        out[target[fits], DEGREE + nth[fits]] = source[fits]
        out[:, -2:] = rng.integers(0, n, (n, 2))
        out = np.sort(out, axis=1)
        out[:, 1:][out[:, 1:] == out[:, :-1]] = -1
        return np.where(out >= 0, members[out], -1).astype("i4")

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the nodes its beam ends with, best first, and their cosines; -1 where a beam is not full."""
        found = self.top[largest(queries @ self.vectors[self.top].T, min(beam, len(self.top)))]
        for level in reversed(self.levels):
            # the whole beam enters the next level: groups too dense to be left by their own links are met above
            found, cosine = self.search_level(queries, found, *level, beam)
        return found, cosine

    def search_level(self, queries: np.ndarray, entry: np.ndarray, members: np.ndarray, links: np.ndarray,
                     beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, rows = len(queries), np.arange(len(queries))
        row_of = np.full(len(self.vectors), -1)
        row_of[members] = np.arange(len(members))
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column stands for missing links
        seen[:, -1] = True
        seen[rows[:, None], entry] = True
        found = np.full((n, beam), -1)
        cosine = np.full((n, beam), -2.0, "f4")
        width = min(beam, entry.shape[1])
        found[:, :width] = entry[:, :width]
        near = np.matmul(self.vectors[found[:, :width]], queries[:, :, None])[:, :, 0]
        cosine[:, :width] = np.where(found[:, :width] >= 0, near, -2)
        expanded = found < 0
        active = rows
        while len(active):
            # every open query expands its best nodes that are not yet expanded
            at = np.argsort(expanded[active], axis=1, kind="stable")[:, :EXPANDED]
            old = np.take_along_axis(expanded[active], at, 1)
            expanded[active[:, None], at] = True
            next_ = np.where(old[:, :, None], -1, links[row_of[found[active[:, None], at]]]).reshape(len(active), -1)
            next_.sort(axis=1)
            next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
            fresh = ~seen[active[:, None], next_]
            next_ = next_[:, fresh.any(axis=0)]
            fresh = fresh[:, fresh.any(axis=0)]
            seen[active[:, None], next_] = True
            near = np.where(fresh, np.matmul(self.vectors[next_], queries[active][:, :, None])[:, :, 0], -2)
            nodes = np.concatenate([found[active], np.where(fresh, next_, -1)], axis=1)
            scores = np.concatenate([cosine[active], near], axis=1)
            done = np.concatenate([expanded[active], ~fresh], axis=1)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
            found[active], cosine[active] = np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1)
            expanded[active] = np.take_along_axis(done, best, 1) | (found[active] < 0)
            active = active[~expanded[active].all(axis=1)]
        return found, cosine


def compared(graph: SmallWorld, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All links from ``queries`` to nodes of the graph, as positions, by comparison with every node."""
    return np.nonzero(queries @ graph.vectors.T >= least)


def searched(graph: SmallWorld, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The same by search; queries that land in a dense group are compared with every node."""
    found, cosine = graph.search(queries, graph.beam)
    links = cosine >= least
    crowded = np.flatnonzero(links.sum(axis=1) > CROWDED)
    links[crowded] = False
    q, slot = np.nonzero(links)
    rest = compared(graph, queries[crowded], least)
    return np.r_[q, crowded[rest[0]]], np.r_[found[q, slot], rest[1]]


def audit(graph: SmallWorld, queries: np.ndarray, least: float) -> None:
    """Widen the graph's beam until searches find nearly all links of the sampled queries.

    Queries count alike however many links they have, and those in dense groups
    are judged apart from the others, so neither kind hides what the other misses.
    """
    order = np.random.default_rng(0).permutation(len(queries))[:AUDIT_DRAWS * AUDITED]
    sample, true = np.empty((0, queries.shape[1]), "f4"), np.empty(0, "i8")
    for start in range(0, len(order), AUDITED):
        drawn = queries[order[start:start + AUDITED]].astype("f4")
        links = np.bincount(compared(graph, drawn, least)[0], minlength=len(drawn))
        sample, true = np.concatenate([sample, drawn[links > 0]]), np.r_[true, links[links > 0]]
        if np.sum(true <= CROWDED) >= AUDITED // 2:
            break
    kinds = [kind for kind in (true > CROWDED, true <= CROWDED) if kind.any()]

    def misses() -> bool:
        found = np.bincount(searched(graph, sample, least)[0], minlength=len(sample)) / true
        return any(found[kind].mean() < RECALL for kind in kinds)

    while kinds and graph.beam < len(graph.vectors) and misses():
        graph.beam *= 2


def links_into(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links from ``queries`` into the graph's nodes, as positions; ``exact`` and ``queries`` are in double precision."""
    q, node = searched(graph, queries.astype("f4"), least - ROUNDING)
    sure = np.zeros(len(q), bool)
    for i in range(0, len(q), 10**6):
        part = slice(i, i + 10**6)
        sure[part] = np.einsum("nd,nd->n", queries[q[part]], exact[node[part]]) >= least
    return q[sure], node[sure]


def join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the trees that the links ``a``-``b`` connect; ``root`` names each item's tree by its smallest item."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def link_block(block: dict, shard: dict, least: float) -> pd.DataFrame:
    """Links of a block of nodes, with ``unit`` vectors, into one shard.

    Per linked node: how many vectors of the shard it links to (for the block's
    nodes), and the smallest node of its tree among these links.
    """
    ids = np.union1d(block["ids"], shard["ids"])  # numbered by id, so that the smallest item has the smallest id
    at_block, at_shard = np.searchsorted(ids, block["ids"]), np.searchsorted(ids, shard["ids"])
    counts, root = np.zeros(len(ids), "i8"), np.arange(len(ids))
    for start in range(0, len(block["unit"]), QUERIES_AT_ONCE):
        q, node = links_into(shard["graph"], shard["unit"], block["unit"][start:start + QUERIES_AT_ONCE], least)
        a, b = at_block[start + q], at_shard[node]
        np.add.at(counts, a[a != b], shard["copies"][node[a != b]])
        root = join_trees(root, a, b)
    linked = np.flatnonzero((counts > 0) | (root != np.arange(len(ids))))
    return pd.DataFrame({"node": ids[linked], "n_links": counts[linked], "component": ids[root[linked]]})


def embedding_links(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors at a cosine of ``least`` or more,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the vector that bears it.  Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing; vectors of different length do
    not link.  Repeated rows count as separate copies.  Other columns are not read.
    """
    values = F.col("embedding")
    usable = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.transform(values, lambda x: x.cast("double") + 0.0)).alias("embedding"))
    nodes = rows.where("embedding is not null and vec_id is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes.withColumn("size", F.size("embedding")), "vectors")
    n_nodes, n_values = nodes.agg(F.count("*"), F.sum("size")).first()
    if not n_nodes:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.col("vec_id").isNotNull().alias("kept"))

    def pieces(of_nodes: int) -> int:
        return -(-max(n_nodes, n_values // WIDTH) // of_nodes)

    def packed(part: pd.DataFrame, with_graph: bool) -> bytes:
        part = part.sort_values("node")
        vectors = np.stack(part["embedding"])
        small = vectors.astype("f4")
        out = {"ids": part["node"].to_numpy(), "copies": part["copies"].to_numpy(),
               "vectors": small if (small == vectors).all() else vectors}
        return pickle.dumps(out | {"graph": SmallWorld(unit(vectors), least)} if with_graph else out)

    def grouped(name: str, n: int, with_graph: bool) -> DataFrame:
        def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"size": [key[0]], name: [key[1]], f"{name}_data": [packed(part, with_graph)]})

        return (nodes.withColumn(name, F.pmod(F.xxhash64("node"), F.lit(n))).groupBy("size", name)
                .applyInPandas(build, f"size int, {name} long, {name}_data binary"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, audited = {}, False
        for batch in batches:
            for i in range(batch.num_rows):
                size, data = batch.column(0)[i].as_py(), pickle.loads(batch.column(1)[i].as_py())
                data |= {"size": size, "unit": unit(data["vectors"].astype("f8"))}
                if "graph" in data:
                    shard, audited = data, False
                elif shard.get("size") == size:  # a shard may hold no vector of this length
                    if not audited:  # nodes are dealt at random, so one block speaks for the others
                        audit(shard["graph"], data["unit"], least - ROUNDING)
                        audited = True
                    yield pa.RecordBatch.from_pandas(link_block(data, shard, least), preserve_index=False)

    n_shards, n_blocks = pieces(SHARD_NODES), pieces(BLOCK_NODES)
    n_loads = -(-n_blocks // BLOCKS_A_LOAD)
    graphs, blocks = stored(grouped("shard", n_shards, True), "graphs"), grouped("block", n_blocks, False)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    # every block meets every shard; a task holds one graph at a time, followed by its blocks
    loaded = graphs.withColumn("load", numbers(n_loads)).select("size", "shard", "load", F.lit(-1).alias("block"), F.col("shard_data").alias("data"))
    asking = blocks.withColumn("shard", numbers(n_shards)).select(
        "size", "shard", F.pmod("block", F.lit(n_loads)).alias("load"), "block", F.col("block_data").alias("data"))
    found = stored(loaded.unionByName(asking)
                   .repartitionById(n_shards * n_loads, (F.col("shard") * n_loads + F.col("load")).cast("int"))
                   .sortWithinPartitions("size", "shard", "load", "block").select("size", "data")
                   .mapInArrow(link, "node long, n_links long, component long"), "vector-links")

    reached = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
    linked = (nodes.select("node", "copies", "embedding")
              .join(found.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
              .join(reached, "node", "left")
              .select("embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return rows.join(linked, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))
