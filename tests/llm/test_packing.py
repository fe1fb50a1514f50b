"""Packing: every id in one piece, full windows, related documents side by side."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from voltaframe.llm.bpe import default_vocabulary
from voltaframe.llm.packing import ShardIndex, pack, tokenizer

SCHEMA = "length long, text string, doc_id long"


def corpus():
    rng = random.Random(4)
    topics = [[f"{a}{b}" for a in rng.sample("bdfglmnprst", 5) for b in rng.sample("aeiou", 3)] for _ in range(6)]
    texts = [" ".join(rng.choices(topics[i % 6], k=rng.randrange(1, 400))) for i in range(240)]
    return [*texts, None, "", "word " * 30_000, "same text", "same text"]


def test_pieces_cover_every_document(spark):
    texts = corpus()
    docs = spark.createDataFrame([(1, t, i) for i, t in enumerate(texts)], SCHEMA)
    rows = pack(docs, window=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    encode = Tokenizer.from_file(default_vocabulary()).encode
    for i, text in enumerate(texts):
        ids, at = [*encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = ids[at:at + r["length"]]
            assert (r["start"], r["doc_tokens"]) == (at, len(ids)) and len(part) == r["length"] > 0
            assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
            at += len(part)
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    assert pack(docs.limit(0)).count() == 0


def test_ids_equal_the_reference_encoder():
    odd = ["", "  ", "a<|endoftext|> b  ", "x  \n\n  y \n", " \xa0a\x85", "²³ Ⅷ ½ 123", "don't I'LL 'S'", "\x00\x1f 🤷🏽‍♀️ é́ 漢字  "]
    for text in odd:
        assert tokenizer(default_vocabulary()).encode(text, allowed_special="all") == \
            Tokenizer.from_file(default_vocabulary()).encode(text, add_special_tokens=False).ids


def test_neighbours_are_ranked_by_bm25():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 60, rng.integers(1, 80)).astype("u2") for _ in range(50)]
    frequency = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=60)
    mean = np.mean([len(d) for d in docs])
    index = ShardIndex(docs, frequency, 50, mean)
    index.unused[[7, 9]] = False
    scores = {}
    for i, d in enumerate(docs):
        counts = {t: (d == t).sum() for t in np.unique(docs[9])}
        scores[i] = sum(np.log1p((50 - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * 2.2
                        / (n + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t, n in counts.items())
    want = sorted((i for i in scores if scores[i] > 0 and i not in (7, 9)), key=lambda i: -scores[i])
    assert index.neighbours(9).tolist() == want
