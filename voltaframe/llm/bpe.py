"""Byte-level BPE encoding and decoding with a public vocabulary file.

A piece of text is encoded by a priority queue of merge ranks over a doubly
linked list of symbols.  Merging two neighbours leaves older queue entries
behind that no longer describe the list; they are skipped when they surface.
Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from voltaframe.llm.frames import as_texts, map_batches

VOCABULARY = "byte_bpe_50k.json"
#: The vocabulary's split pattern: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded pieces remembered per process, and the longest piece remembered.
CACHE_PIECES, CACHE_CHARS = 400_000, 48


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_strings(path: str) -> tuple[list[bytes], dict[str, int]]:
    """The byte string of each id of a tokenizer file, and its special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    to_byte, vocab = printable_bytes(), spec["model"]["vocab"]
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = [b""] * (1 + max([*vocab.values(), *specials.values()]))
    for token, i in vocab.items():
        strings[i] = token.encode() if token in specials else bytes(map(to_byte.__getitem__, token))
    for token, i in specials.items():
        strings[i] = token.encode()
    return strings, specials


class BytePairEncoder(dict):
    """Maps a piece of text to its ids, packed as little-endian unsigned 32-bit integers.

    As a dictionary it remembers encoded pieces, and computes missing ones.
    """

    def __init__(self, path: str):
        super().__init__()
        self.strings, specials = token_strings(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab = model["vocab"]
        self.byte_ids = [0] * 256
        for char, byte in printable_bytes().items():
            self.byte_ids[byte] = vocab[char]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.split = regex.compile(SPLIT)
        self.specials = {t: struct.pack("<I", i) for t, i in specials.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None

    def __missing__(self, piece: str) -> bytes:
        ids = self.merge(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHE_CHARS:
            if len(self) >= CACHE_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the lowest-ranked, then leftmost, pair of neighbours is merged until none is left."""
        ids = [self.byte_ids[b] for b in piece]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(found[0], i, ids[i], ids[i + 1], found[1])
                 for i in range(n - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # stale: a neighbour was merged meanwhile
            ids[i], ids[j] = merged, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (found[0], i, merged, ids[k], found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (found[0], h, ids[h], merged, found[1]))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; a special token's string becomes that token."""
        if self.special_split is None or not any(t in text for t in self.specials):
            return b"".join(map(self.__getitem__, self.split.findall(text)))
        return b"".join(self.specials[part] if part in self.specials
                        else b"".join(map(self.__getitem__, self.split.findall(part)))
                        for part in self.special_split.split(text))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, loaded once per process."""
    return BytePairEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Packed token ids of every whole text: ``doc_id, ids``.

    A null or empty text has no ids.  Rows are independent, so repeated rows
    give repeated results and an empty table an empty one; other columns are
    not read.
    """
    path = vocabulary or default_vocabulary()

    def encode(batch: pa.RecordBatch) -> dict[str, list]:
        bpe = encoder(path)
        return {"doc_id": batch.column(0), "ids": [bpe.encode(t) for t in as_texts(batch.column(1))]}

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, ids binary")


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every text, decode its ids again, and return the count and digests of both.

    One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``,
    with ids hashed as little-endian unsigned 32-bit integers.  A null text
    counts as empty.
    """
    path = vocabulary or default_vocabulary()

    def digest(batch: pa.RecordBatch) -> dict[str, list]:
        bpe = encoder(path)
        ids = [bpe.encode(t) for t in as_texts(batch.column(1))]
        return {"doc_id": batch.column(0), "n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids]}

    return map_batches(docs.select("doc_id", "text"), digest,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
