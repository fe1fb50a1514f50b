"""Exact removal of lines that repeat across documents.

Every line becomes a 128-bit hash of its key.  The hashes are range-partitioned
with a secondary sort by document and position, so one pass over each partition
meets a key's first document first; all later documents lose the line.  What
comes back is a compressed bitmap of kept lines per document, not text.

A key may hold a third of all lines: the range split continues inside such a
key by document, and only the rows that open a partition need to know whether
an earlier partition ended with the same key.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaframe.llm.frames import BATCH_ROWS, as_bytes, fresh_name, map_batches
from voltaframe.session import stored

#: Shortest key, in code points, that counts as repeated.
MIN_CHARS = 10

OCCURRENCES = "hi long, lo long, doc_id long, position int"
VERDICTS = "hi long, lo long, doc_id long, position int, role string"


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip().lower()


def code_points(text: bytes) -> int:
    """Characters of UTF-8 text: its bytes less the continuation bytes."""
    return len(text) if text.isascii() else len(text.decode("utf-8", "replace"))


def line_occurrences(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Key hash, document and position of every line whose key is long enough to count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                digests, ids, positions = [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), as_bytes(part.column(1)), strict=True):
                    for position, line in enumerate(text.split(b"\n")):
                        key = line_key(line)
                        if len(key) >= min_chars and code_points(key) >= min_chars:
                            digests.append(xxhash.xxh3_128_digest(key))
                            ids.append(doc_id)
                            positions.append(position)
                halves = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype("i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64()),
                     pa.array(positions, pa.int32())], names=["hi", "lo", "doc_id", "position"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, OCCURRENCES)


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition: rows of later documents are ``repeat``.

    The first document's rows of the key that opens the partition are
    ``opening``: they are repeats only if another partition met the key in a
    smaller document.  The one ``closing`` row tells the first document of the
    key that the partition ends with.
    """
    key, first, opening = None, 0, None  # the current key, its first document, the partition's first key
    schema = pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("doc_id", pa.int64()),
                        ("position", pa.int32()), ("role", pa.string())])
    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, doc = (batch.column(i).to_numpy() for i in range(3))
        new = np.r_[True, (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])]
        if key == (hi[0], lo[0]):
            new[0] = False
        # first document of each key; run 0 is the key that goes on from the batch before
        firsts = np.r_[first, doc[new]][np.cumsum(new)]
        if opening is None:
            opening = hi[0], lo[0]
        repeat = doc != firsts
        opens = ~repeat & (hi == opening[0]) & (lo == opening[1])
        key, first = (hi[-1], lo[-1]), firsts[-1]
        told = pa.array(repeat | opens)
        rows = batch.filter(told)
        roles = pc.if_else(pa.array(repeat[repeat | opens]), "repeat", "opening")
        yield pa.RecordBatch.from_arrays([*rows.columns, roles], schema=schema)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
            (int(key[0]), int(key[1]), int(first), None, "closing"), schema.types, strict=True)], schema=schema)


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, position`` of every line whose key occurs in a document with a smaller id."""
    occurrences = stored(line_occurrences(docs, min_chars), "line-hashes")
    order = ["hi", "lo", "doc_id", "position"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streamed = (occurrences.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .mapInArrow(_first_occurrences, VERDICTS))
    verdicts = stored(streamed, "line-verdicts")
    # one row per partition at most, so small enough to broadcast
    closing = (verdicts.where("role = 'closing'").groupBy("hi", "lo")
               .agg(F.min("doc_id").alias("first_doc_id")))
    opening = (verdicts.where("role = 'opening'").join(F.broadcast(closing), ["hi", "lo"])
               .where("first_doc_id < doc_id"))
    return (verdicts.where("role = 'repeat'").select("doc_id", "position")
            .unionByName(opening.select("doc_id", "position")))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, kept_lines`` for every document that loses lines.

    ``kept_lines`` is a zlib-compressed bitmap, one bit per line up to the last
    dropped one; lines beyond it stay.  Lines are what lies between line feeds;
    a null or empty text is one empty line.  Documents with a null id neither
    lose lines nor take them from others; rows that share an id count as one
    document.  Other columns are not read.
    """
    def pack(batch: pa.RecordBatch) -> dict[str, list]:
        out = []
        for positions in batch.column(1).to_pylist():
            bits = np.ones(max(positions) // 8 * 8 + 8, bool)
            bits[positions] = False
            out.append(zlib.compress(np.packbits(bits).tobytes()))
        return {"doc_id": batch.column(0), "kept_lines": out}

    dropped = dropped_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_list("position"))
    return map_batches(dropped, pack, "doc_id long, kept_lines binary")


def kept_text(text: bytes, bitmap: bytes | None) -> tuple[bytes, int, int]:
    """The kept lines of a text, how many lines it had, and how many it lost."""
    if bitmap is None:
        return text, text.count(b"\n") + 1, 0
    lines = text.split(b"\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), "u1")).tolist()
    kept = list(itertools.compress(lines, itertools.chain(keep, itertools.repeat(1))))
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def _with_bitmaps(docs: DataFrame, min_chars: int) -> tuple[DataFrame, str]:
    """All of ``docs`` with the bitmap of each document in a new last column."""
    bitmaps = keep_bitmaps(docs, min_chars)
    key, column = fresh_name(docs, "bitmap_doc_id"), fresh_name(docs, "kept_lines")
    bitmaps = bitmaps.select(F.col("doc_id").alias(key), F.col("kept_lines").alias(column))
    return docs.join(bitmaps.hint("shuffle_hash"), docs["doc_id"] == bitmaps[key], "left").drop(key), column


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; every other column and row stays."""
    joined, column = _with_bitmaps(docs, min_chars)
    text_at, bitmap_at = docs.columns.index("text"), len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(text_at)
            new = [None if missing else kept_text(text, bitmap)[0].decode() for missing, text, bitmap in zip(
                old.is_null().to_pylist(), as_bytes(old), batch.column(bitmap_at).to_pylist(), strict=True)]
            columns = [*batch.columns[:bitmap_at]]
            columns[text_at] = pa.array(new, old.type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:bitmap_at])

    return joined.mapInArrow(run, T.StructType(docs.schema.fields))


def line_dedup_digests(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document: ``doc_id, n_lines, n_dropped, kept_sha256`` of the text its kept lines make."""
    joined, column = _with_bitmaps(docs.select("doc_id", "text"), min_chars)

    def digest(batch: pa.RecordBatch) -> dict[str, list]:
        kept = [kept_text(*x) for x in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True)]
        return {"doc_id": batch.column(0), "n_lines": [x[1] for x in kept], "n_dropped": [x[2] for x in kept],
                "kept_sha256": [hashlib.sha256(x[0]).hexdigest() for x in kept]}

    return map_batches(joined.select("doc_id", "text", column), digest,
                       "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
