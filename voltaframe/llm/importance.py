"""Importance resampling of documents towards a target text collection.

Documents and target are counted as hashed word features.  A feature's gain is
the logarithm of how much more frequent it is in the target, and a document's
weight the sum of its gains.  Adding Gumbel noise to the weights and taking the
highest scores draws documents without replacement in proportion to their
importance.

The words come from Aho-Corasick dictionaries.  Each block of text gets a
dictionary of its distinct words, bounded by delimiters on both sides so that
only whole words match; a word's payload is its CRC and its length.  A scan
emits the payloads in order, and those of neighbouring words are composed into
the CRC of their phrase without looking at the text again.  A dictionary is as
large as its block allows, so no vocabulary of the corpus has to fit anywhere.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.llm.frames import as_bytes, map_batches, totals
from voltaframe.operators.ids import dense_ids
from voltaframe.session import stored

#: Features are runs of up to so many words, hashed to so many buckets.
LONGEST_RUN, BUCKETS = 1, 10_000
#: Share of the documents with enough words that is drawn, in per cent, and the seed of the draw.
DRAWN_PERCENT, MIN_WORDS, SEED = 10, 20, 2024
#: Upper case becomes lower case; what is neither a letter, a digit nor part of a longer character becomes a blank.
CLEAN = bytes(c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c if c > 127 or chr(c).isalnum() else 32
              for c in range(256))
#: Text that shares one dictionary, in bytes.
BLOCK_BYTES = 2_000_000
#: A longer word enters the dictionary under a short name that no text holds, which keeps the dictionary small.
LONG_WORD = re.compile(rb"[^ ]{65,}")
POLYNOMIAL = 0xEDB88320


def pieces(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The cleaned text in pieces of about ``size`` bytes that begin and end with a blank and cut no word."""
    text, start = b" " + text.translate(CLEAN) + b" ", 0
    while start < len(text) - 1:
        end = text.find(b" ", min(start + size, len(text) - 1))
        yield text[start:end + 1]
        start = end


def scanned(block: list[bytes]) -> list[np.ndarray]:
    """The payloads of the words of each piece, in order: the CRC in the lower 32 bits, the length above."""
    names: dict[bytes, bytes] = {}
    block = [LONG_WORD.sub(lambda m: names.setdefault(m[0], b"\0%d" % len(names)), piece) for piece in block]
    words = {name: word for word, name in names.items()}
    dictionary = ahocorasick.Automaton()
    for name in set().union(*(piece.split() for piece in block)):
        word = words.get(name, name)
        dictionary.add_word(f" {name.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    if not len(dictionary):
        return [np.zeros(0, "i8") for _ in block]
    dictionary.make_automaton()
    return [np.array([payload for _, payload in dictionary.iter(piece.decode("latin-1"))], "i8") for piece in block]


def blocks(texts: list[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    """The pieces of all texts, each with its text's position, in blocks that share a dictionary."""
    block, held = [], 0
    for i, text in enumerate(texts):
        for piece in pieces(text):
            block.append((i, piece))
            held += len(piece)
            if held >= BLOCK_BYTES:
                yield block
                block, held = [], 0
    if block:
        yield block


def payloads(texts: list[bytes]) -> list[np.ndarray]:
    """The payloads of the words of each whole text."""
    found: list[list[np.ndarray]] = [[np.zeros(0, "i8")] for _ in texts]
    for block in blocks(texts):
        for (i, _), part in zip(block, scanned([piece for _, piece in block]), strict=True):
            found[i].append(part)
    return [np.concatenate(parts) for parts in found]


@functools.cache
def shift_images(power: int) -> np.ndarray:
    """What 2**``power`` further zero bytes make of each of the 32 bits of a CRC."""
    if power:
        half = shift_images(power - 1)
        return shifted(half, half)
    bits = np.uint32(1) << np.arange(32, dtype="u4")
    for _ in range(8):
        bits = bits >> 1 ^ np.where(bits & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return bits


def shifted(crc: np.ndarray, images: np.ndarray) -> np.ndarray:
    out = np.zeros_like(crc)
    for bit in range(32):
        out ^= np.where(crc >> np.uint32(bit) & 1, images[bit], np.uint32(0))
    return out


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRCs of texts whose two parts have these CRCs; ``length`` is that of the second part."""
    for power in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> power & 1, shifted(first, shift_images(power)), first)
    return first ^ second


def buckets(words: np.ndarray, longest_run: int, n_buckets: int) -> np.ndarray:
    """The bucket of every run of up to ``longest_run`` neighbouring words, composed from their payloads."""
    crc, length = (words & 0xFFFFFFFF).astype("u4"), words >> 32
    runs, out = crc, [crc]
    for n in range(1, min(longest_run, len(words))):
        blank = joined(runs[:-1], np.uint32(zlib.crc32(b" ")), np.ones(len(runs) - 1, "i8"))
        runs = joined(blank, crc[n:], length[n:])
        out.append(runs)
    return np.concatenate(out) % np.uint32(n_buckets)


def hashed_features(docs: DataFrame, id_column: str | None, longest_run: int, n_buckets: int) -> DataFrame:
    """``id, n_words, features`` per row: the buckets of all features of the text, packed."""
    kind = np.min_scalar_type(n_buckets - 1).newbyteorder("<")

    def scan(batch: pa.RecordBatch) -> dict[str, list]:
        words = payloads(as_bytes(batch.column(1)))
        return {"id": batch.column(0), "n_words": [len(w) for w in words],
                "features": [buckets(w, longest_run, n_buckets).astype(kind).tobytes() for w in words]}

    key = F.col(id_column) if id_column else F.lit(None)
    return map_batches(docs.select(key.cast("long").alias("id"), "text"), scan, "id long, n_words long, features binary")


def bucket_counts(features: DataFrame, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs in a whole table of features."""
    kind = np.min_scalar_type(n_buckets - 1).newbyteorder("<")
    return totals(features.select("features"), lambda batch: np.bincount(
        np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=n_buckets), n_buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], "i8")


def gumbel(doc_id: int | None, seed: int) -> int:
    """Thousandfold Gumbel noise of a document, the same in every run, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             longest_run: int = LONGEST_RUN, n_buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, in proportion to their likeness to ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of
    ``docs(doc_id, text)``; ``rank`` counts the drawn documents from the highest
    score on, ties going to the smaller id, and is null for the others.
    ``target`` needs a column ``text``.  A null or empty text has no features and
    weight 0.  Repeated rows are drawn as documents of their own, an empty
    ``docs`` gives an empty result, and an empty ``target`` makes rare features
    count more.  Other columns are not read.
    """
    features = stored(hashed_features(docs, "doc_id", longest_run, n_buckets), "word-features")
    gains = bucket_gains(bucket_counts(features, n_buckets),
                         bucket_counts(hashed_features(target, None, longest_run, n_buckets), n_buckets))
    kind = np.min_scalar_type(n_buckets - 1).newbyteorder("<")

    def score(batch: pa.RecordBatch) -> dict[str, list]:
        found = [np.frombuffer(x, kind) for x in batch.column(2).to_pylist()]
        ids, weights = batch.column(0).to_pylist(), [int(gains[x].sum()) for x in found]
        return {"doc_id": batch.column(0), "n_words": batch.column(1), "n_features": [len(x) for x in found],
                "weight": weights, "score": [w + gumbel(i, seed) for w, i in zip(weights, ids, strict=True)]}

    scored = map_batches(features, score, "doc_id long, n_words long, n_features long, weight long, score long")
    long_enough = F.col("n_words") >= min_words
    n_drawn = features.where(long_enough).count() * percent // 100
    ranked = dense_ids(scored.where(long_enough), [F.col("score").desc(), F.col("doc_id")], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
