"""Near-duplicate documents by DartMinHash signatures and banded joins.

A text is the set of its five-word shingles, each weighted by a little more the
more often it occurs.  Hashed darts fall on every shingle along a rank axis, as a
Poisson process that is the same in every document; a dart counts if it lands
inside the shingle's weight.  Only darts below a rank bound are thrown, about
k ln k per document whatever its length.  Each dart belongs to one of the k
coordinates of the signature, which keeps its earliest dart.  Two signatures
agree in a coordinate with the probability of the weighted Jaccard similarity.

Documents with equal bands meet in a bucket.  A bucket is linked to its smallest
document first, not pair by pair; what a bucket still holds apart afterwards is
compared across the parts.  Every link is verified on the shingle sets.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.llm.frames import as_bytes, fresh_name, map_batches
from voltaframe.operators.graph import components
from voltaframe.session import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Signature: so many bands of so many coordinates.  A pair at 0.8 shares a band with probability 0.99997.
BANDS, ROWS = 20, 4
#: What a shingle's weight gains with the logarithm of its count.  Links are judged on plain sets, so a text and the same
#: text three times over must agree in most coordinates too: at this gain they do in 0.9 of them.
COUNT_GAIN = 0.1
#: Documents of a bucket that are compared with as many others at once, and their shingles; fewer if they are long.
BLOCK_DOCS, BLOCK_SHINGLES = 64, 4_000_000
#: Odd multipliers that mix words into shingles and darts into hashes.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], "u8")

SKETCH = "doc_id long, n_shingles int, shingles binary, twins_hi long, twins_lo long, bands array<long>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * MIX[0]
    x = (x ^ (x >> np.uint64(29))) * MIX[1]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of ``n`` words of many texts: text number, hash and count, sorted by both.

    A text of fewer words is one window, one without words has none.
    """
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), "i8", len(words))
    codes = np.fromiter(map(zlib.crc32, itertools.chain.from_iterable(words)), "u8", sizes.sum())
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(texts)), sizes)
    left = np.repeat(ends, sizes) - np.arange(len(codes))  # words from here to the end of the text
    padded = np.r_[codes, np.zeros(n, "u8")]
    total = np.zeros(len(codes), "u8")
    for i in range(n):
        total = (total ^ np.where(left > i, padded[i:len(codes) + i], np.uint64(2**32))) * MIX[i % len(MIX)]
        total ^= total >> np.uint64(31)
    whole = (left >= n) | (left == np.repeat(sizes, sizes))
    doc, total = doc[whole], mixed(total[whole])
    order = np.argsort(total)
    order = order[np.argsort(doc[order].astype("u2" if len(texts) < 2**16 else "u8"), kind="stable")]
    doc, total = doc[order], total[order]
    new = np.flatnonzero(np.r_[True, (total[1:] != total[:-1]) | (doc[1:] != doc[:-1])][:len(doc)])
    return doc[new], total[new], np.diff(np.r_[new, len(doc)])


def earliest_darts(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int, k: int) -> np.ndarray:
    """The hash of the earliest dart in each of ``k`` coordinates, for many documents at once.

    ``doc, element, weight`` list the weighted elements of all documents.  The
    rank bound of a document doubles until all its coordinates are hit.
    """
    rank = np.full(n_docs * k, np.inf)
    kept = np.zeros(n_docs * k, "u8")
    total = np.bincount(doc, weight, n_docs)
    bound = k * (np.log(k) + 3) / np.maximum(total, 1e-9)
    todo = np.flatnonzero(total)
    while len(todo):
        active = np.isin(doc, todo)
        # one strip for each whole unit of weight; the last is only partly inside
        reps = np.ceil(weight[active]).astype("i8")
        d = np.repeat(doc[active], reps)
        strip = np.arange(len(d)) - np.repeat(np.cumsum(reps) - reps, reps)
        inside = np.repeat(weight[active], reps) - strip
        state = mixed(np.repeat(element[active], reps) + strip.astype("u8") * MIX[2])
        at = np.zeros(len(d))
        while len(d):
            state = mixed(state + MIX[3])  # the next dart of each strip
            at = at - np.log(((state >> np.uint64(11)).astype("f8") + 0.5) * 2.0**-53)
            below = at < bound[d]
            d, inside, state, at = d[below], inside[below], state[below], at[below]
            place = mixed(state + MIX[4])
            hit = (place >> np.uint64(11)).astype("f8") * 2.0**-53 < inside
            slot = d[hit] * k + (mixed(place) % np.uint64(k)).astype("i8")[hit]
            darts, ranks = place[hit], at[hit]
            np.minimum.at(rank, slot, ranks)
            best = rank[slot] == ranks
            kept[slot[best]] = darts[best]
        open_ = np.isinf(rank.reshape(n_docs, k)[todo]).any(axis=1)
        todo = todo[open_]
        bound[todo] *= 2
    return kept.reshape(n_docs, k)


def sketch_batch(texts: list[bytes], bands: int = BANDS, rows: int = ROWS) -> list[tuple]:
    """Per text: number of distinct shingles, their sorted 32-bit hashes, a 128-bit digest of the set, band hashes."""
    doc, element, count = shingle_sets(texts)
    signature = earliest_darts(doc, element, 1 + COUNT_GAIN * np.log(count), len(texts), bands * rows).reshape(-1, bands, rows)
    hashed = np.zeros(signature.shape[:2], "u8")
    for i in range(rows):
        hashed = mixed(hashed + signature[:, :, i] * MIX[i])
    hashed = mixed(hashed + np.arange(bands, dtype="u8")).astype("i8")
    ends = np.searchsorted(doc, np.arange(len(texts) + 1))
    sums = [np.r_[np.uint64(0), np.cumsum(mixed(element + m), dtype="u8")] for m in MIX[:2]]
    digests = [(x[ends[1:]] - x[ends[:-1]]).astype("i8").tolist() for x in sums]
    short = (element >> np.uint64(32)).astype("u4")  # the upper half keeps the order
    return [(int(b - a), short[a:b].tobytes(), x, y, h if b > a else [])
            for a, b, x, y, h in zip(ends[:-1], ends[1:], *digests, hashed.tolist(), strict=True)]


def sketches(docs: DataFrame) -> DataFrame:
    """Shingle set and band hashes of every document with an id."""
    names = [x.split()[0] for x in SKETCH.split(", ")]

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        found = sketch_batch(as_bytes(batch.column(1)))
        columns = list(zip(*found, strict=True)) or [[] for _ in names[1:]]
        return dict(zip(names, [batch.column(0), *columns], strict=True))

    return map_batches(docs.select("doc_id", "text").where("doc_id is not null"), run, SKETCH)


def _similar(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            x, y = np.frombuffer(x, "u4"), np.frombuffer(y, "u4")
            common = len(np.intersect1d(x, y))
            keep.append(common >= least * (len(x) + len(y) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def common_shingles(a: list[np.ndarray], b: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each set of ``b``."""
    every_a, every_b = np.concatenate(a), np.concatenate(b)
    shared = np.intersect1d(every_a, every_b)
    out = np.zeros((len(a), len(b)), "f4")
    sides = []
    for sets, every in ((a, every_a), (b, every_b)):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        known = np.isin(every, shared)
        sides.append((owner[known], np.searchsorted(shared, every[known]), len(sets)))
    for start in range(0, len(shared), width):
        marks = []
        for owner, column, n in sides:
            here = (column >= start) & (column < start + width)
            mark = np.zeros((n, width), "f4")
            mark[owner[here], column[here] - start] = 1
            marks.append(mark)
        out += marks[0] @ marks[1].T
    return out


def _links_across(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of documents that lie in different parts."""
    for batch in batches:
        for i in range(batch.num_rows):
            one, two = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            a, b = ([np.frombuffer(d["shingles"], "u4") for d in docs] for docs in (one, two))
            common = common_shingles(a, b)
            total = np.add.outer([len(x) for x in a], [len(x) for x in b]) - common
            apart = np.not_equal.outer([d["part"] for d in one], [d["part"] for d in two])
            x, y = np.nonzero(apart & (common >= least * total))
            yield pa.RecordBatch.from_arrays([pa.array([docs[k]["doc_id"] for k in at], pa.int64())
                                              for docs, at in ((one, x), (two, y))], names=["a", "b"])


def verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The ``pairs(a, b)`` whose shingle sets have a Jaccard similarity of ``least`` or more."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(lambda batches: _similar(batches, least), "a long, b long"))


def duplicate_groups(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, group_id, n_shingles`` for every document with an id.

    ``group_id`` is the smallest id among the documents reachable by links of
    similarity ``least`` or more.  Texts without words link with nothing, and
    texts of fewer than five words only with equal ones.  Repeated rows of an
    id count as one document and give one row.  Other columns are not read.
    """
    all_docs = stored(sketches(docs), "sketches")
    # equal shingle sets are one class, represented by its smallest document
    twins = ["twins_hi", "twins_lo", "n_shingles"]
    worded = all_docs.where("n_shingles > 0")
    classes = worded.groupBy(*twins).agg(F.min("doc_id").alias("representative"))
    members = stored(worded.select("doc_id", *twins).join(classes, twins)
                     .select("doc_id", "representative"), "twins")
    heads = all_docs.join(members.where("doc_id = representative").select("doc_id").distinct(), "doc_id", "left_semi")

    buckets = (heads.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))).distinct()
    shared = buckets.groupBy("bucket").agg(
        F.min(F.struct("doc_id", "n_shingles")).alias("first"), F.count("*").alias("n")).where("n > 1")
    crowded = stored(buckets.join(shared.select("bucket", "first"), "bucket"), "buckets")

    def near_sized(a: str, b: str) -> str:
        return f"least({a}, {b}) >= {least} * greatest({a}, {b})"

    sets = all_docs.select("doc_id", "shingles")
    first = (crowded.where("doc_id != first.doc_id").where(near_sized("n_shingles", "first.n_shingles"))
             .select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")).distinct())
    links = stored(verified(first, sets, least), "verified")

    # Buckets that still hold several parts: compare all but the largest part with the others, block by block.
    parts = components(links)
    placed = crowded.select("bucket", "doc_id", "n_shingles").join(
        parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "part", F.coalesce("component", "doc_id")).drop("component")
    sizes = placed.groupBy("bucket", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    n_blocks = F.greatest(F.sum("n") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)
    split = sizes.groupBy("bucket").agg(F.max(F.struct("n", "part"))["part"].alias("largest"), n_blocks.alias("n_blocks"),
                                        F.count("*").alias("n_parts")).where("n_parts > 1")
    minor = F.col("part") != F.col("largest")
    block = F.pmod(F.xxhash64("doc_id"), F.ceil("n_blocks"))
    blocks = stored(placed.join(split.select("bucket", "largest", "n_blocks"), "bucket").join(sets, "doc_id")
                    .groupBy("bucket", minor.alias("minor"), block.alias("block"))
                    .agg(F.collect_list(F.struct("doc_id", "part", "shingles")).alias("docs")), "apart")
    other = blocks.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("minor", "block", "docs")])
    late = stored(blocks.where("minor").join(other, "bucket").where("not other_minor or other_block <= block")
                  .select("docs", "other_docs")
                  .mapInArrow(lambda batches: _links_across(batches, least), "a long, b long").distinct(), "verified")
    if not late.isEmpty():
        parts = components(links.unionByName(late))

    grouped = (members.join(parts.withColumnRenamed("node", "representative"), "representative", "left")
               .select("doc_id", F.coalesce("component", "representative").alias("group_id")))
    return (all_docs.select("doc_id", "n_shingles").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(grouped.groupBy("doc_id").agg(F.min("group_id").alias("group_id")), "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), "n_shingles"))


def drop_near_duplicates(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows without an id stay, as do all rows that share a kept id.
    """
    key = fresh_name(docs, "dropped_doc_id")
    gone = duplicate_groups(docs, least).where("doc_id != group_id").select(F.col("doc_id").alias(key))
    return docs.join(gone, docs["doc_id"] == gone[key], "left_anti")
