"""Lexical retrieval packing: token sequences filled with related documents.

Documents are tokenized once and range-partitioned by a lexical key, so that
texts with a common vocabulary come close together.  A partition is cut into
shards of bounded size, each with an inverted BM25 index over token ids whose
document frequencies cover the whole corpus.  A seed document opens a window;
the index returns its unused neighbours, best first, which fill the window
greedily.  The document that crosses the end is cut and seeds the next window,
so no window but a partition's last is left open.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.llm.bpe import default_vocabulary, token_strings
from voltaframe.llm.frames import as_texts, map_batches
from voltaframe.session import stored

WINDOW = 2048
#: The id that closes every document.
END_ID = 1
#: The vocabulary's split pattern; nothing can be gained by retrying inside a run, so runs are possessive.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: A shard holds about so many tokens; the index and its texts fit easily in a task's memory.
SHARD_TOKENS = 500_000
#: The usual BM25 constants.
K1, B = 1.2, 0.75

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@functools.cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """A compiled encoder with the vocabulary of a tokenizer file, whose ids are in order of merge rank."""
    strings, specials = token_strings(path)
    ranks = {s: i for i, s in enumerate(strings) if i not in specials.values()}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=specials)


def tokenized(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, lexical_key, ids`` per row: the ids of the text and the end id, and a key for placing it.

    The lexical key is the distinct id with the smallest hash, which two texts
    share with the probability that their vocabularies overlap.
    """
    path = vocabulary or default_vocabulary()

    def encode(batch: pa.RecordBatch) -> dict[str, list]:
        encode_text, kind = tokenizer(path).encode_to_numpy, id_type(path)
        out = {"doc_id": batch.column(0), "lexical_key": [], "ids": []}
        for text in as_texts(batch.column(1)):
            ids = np.append(encode_text(text, allowed_special="all"), np.uint32(END_ID))
            out["lexical_key"].append(int((ids * np.uint32(0x9E3779B1)).min()))
            out["ids"].append(ids.astype(kind).tobytes())
        return out

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, lexical_key long, ids binary")


def id_type(path: str) -> str:
    """The smallest integer type that holds every id of a vocabulary."""
    return "<u2" if tokenizer(path).n_vocab <= 2**16 else "<u4"


def document_frequencies(tokens: DataFrame, kind: str) -> np.ndarray:
    """In how many documents each token id occurs, over the whole corpus; as long as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, "i8")
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                found = np.unique(np.frombuffer(ids, kind))
                if found[-1] >= len(total):
                    total = np.r_[total, np.zeros(found[-1] + 1 - len(total), "i8")]
                total[found] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "n"])

    counts = (tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .toPandas())  # one row per token id of the vocabulary at most
    out = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, "i8")
    out[counts["id"].to_numpy("i8")] = counts["n"]
    return out


class ShardIndex:
    """An inverted BM25 index over the documents of one shard, which forgets documents as they are used."""

    def __init__(self, docs: list[np.ndarray], frequency: np.ndarray, n_docs: int, mean_length: float):
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), lengths)
        # (term, document) pairs with their counts, sorted by term
        pairs, count = np.unique(np.concatenate(docs).astype("i8") * len(docs) + owner, return_counts=True)
        term, self.doc = pairs // len(docs), pairs % len(docs)
        norm = K1 * (1 - B + B * lengths / mean_length)
        idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5))[term]
        self.weight = idf * count * (K1 + 1) / (count + norm[self.doc])
        terms, self.starts = np.unique(term, return_index=True)
        self.sizes = np.diff(np.r_[self.starts, len(term)])
        # the terms of each document, for queries
        by_doc = np.argsort(self.doc, kind="stable")
        self.terms = np.searchsorted(terms, term)[by_doc]
        self.first = np.searchsorted(self.doc[by_doc], np.arange(len(docs) + 1))
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """The unused documents that share a term with the seed, best score first."""
        terms = self.terms[self.first[seed]:self.first[seed + 1]]
        sizes = self.sizes[terms]
        postings = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
        score = np.bincount(self.doc[postings], self.weight[postings], len(self.unused))
        found = np.flatnonzero(self.unused & (score > 0))
        return found[np.argsort(-score[found], kind="stable")]


class Packer:
    """Cuts a stream of documents into pieces that fill one window after the other."""

    def __init__(self, first_sequence: int, window: int):
        self.sequence, self.window, self.filled = first_sequence, window, 0
        self.open: list[tuple] = []  # what lies in the open window: document, start, ids, tokens of the document
        self.pieces: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, start: int = 0, doc_tokens: int | None = None) -> bool:
        """Place a document's ids from ``start`` on; says whether they closed a window."""
        at, closed = 0, False
        while at < len(ids):
            part = ids[at:at + self.window - self.filled]
            self.open.append((doc_id, start + at, part, doc_tokens or len(ids)))
            at, self.filled = at + len(part), self.filled + len(part)
            if self.filled == self.window:
                self.close()
                closed = True
        return closed

    def close(self) -> None:
        offset = 0
        for doc_id, start, part, doc_tokens in self.open:
            crc = zlib.crc32(part.astype("<u4").tobytes())
            self.pieces.append((doc_id, start, len(part), crc, doc_tokens, self.sequence, offset))
            offset += len(part)
        self.sequence, self.filled, self.open = self.sequence + 1, 0, []

    def finish(self) -> None:
        """Deal what lies in the open window to sequences whose lengths are powers of two."""
        rest, left, self.open, self.filled = self.open, self.filled, [], 0
        for size in (1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1):
            self.window = size
            closed = False
            while not closed:
                doc_id, start, part, n = rest.pop(0)
                room = size - self.filled
                if len(part) > room:
                    rest.insert(0, (doc_id, start + room, part[room:], n))
                closed = self.add(doc_id, part[:room], start, n)


def pack_shard(packer: Packer, doc_ids: list, docs: list[np.ndarray], frequency: np.ndarray, n_docs: int,
               mean_length: float) -> None:
    """Place every document of a shard, each next to its best unused neighbours."""
    index = ShardIndex(docs, frequency, n_docs, mean_length)
    seeds = iter(range(len(docs)))
    seed = None
    while True:
        if seed is None:  # nothing related is left: the next unused document opens a new topic
            seed = next((i for i in seeds if index.unused[i]), None)
            if seed is None:
                return
            index.unused[seed] = False
            packer.add(doc_ids[seed], docs[seed])
        last = None
        for neighbour in index.neighbours(seed):
            index.unused[neighbour] = False
            if packer.add(doc_ids[neighbour], docs[neighbour]):
                last = neighbour  # it was cut at the window's end, and seeds the window that holds its rest
                break
        seed = last


def pack(docs: DataFrame, window: int = WINDOW, vocabulary: str | None = None) -> DataFrame:
    """Every document as pieces of token sequences of at most ``window`` ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` per piece.  Each id of each document lies in exactly one piece, and
    the pieces of a sequence follow one another from offset 0.  The last window
    of a partition is split into sequences whose lengths are powers of two, so
    it needs no padding either.  A null or empty text is the end id alone.
    Repeated rows are packed as often as they occur; other columns are not read.
    """
    spark = docs.sparkSession
    kind = id_type(vocabulary or default_vocabulary())
    tokens = stored(tokenized(docs, vocabulary), "tokens")
    n_docs, n_bytes = tokens.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    frequency = document_frequencies(tokens, kind)
    shared = spark.sparkContext.broadcast(frequency)  # as long as the vocabulary
    mean_length = (n_bytes or 0) / np.dtype(kind).itemsize / max(1, n_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = Packer(TaskContext.get().partitionId() << 40, window)
        ids: list = []
        texts: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            rows, packer.pieces = packer.pieces, []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 7)],
                names=[x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(np.frombuffer(packed.as_py(), kind))
                held += len(texts[-1])
                if held >= SHARD_TOKENS:
                    pack_shard(packer, ids, texts, shared.value, n_docs, mean_length)
                    ids, texts, held = [], [], 0
                    yield flush()
        if texts:
            pack_shard(packer, ids, texts, shared.value, n_docs, mean_length)
        packer.finish()
        yield flush()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (tokens.repartitionByRange(parts, "lexical_key", "doc_id").sortWithinPartitions("lexical_key", "doc_id")
            .select("doc_id", "ids").mapInArrow(run, PIECES))
