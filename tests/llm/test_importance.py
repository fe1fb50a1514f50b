"""Importance resampling against a plain count of regular-expression words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from voltaframe.llm import importance
from voltaframe.llm.importance import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "rank string, text string, doc_id long"


def features(text, longest, n_buckets):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % n_buckets for r in runs]


def expected(docs, target, percent, min_words, longest, n_buckets, seed):
    found = {i: features(t, longest, n_buckets) for i, t in docs}
    s = Counter(b for _, f in found.values() for b in f)
    t = Counter(b for x in target for b in features(x, longest, n_buckets)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (big_s + n_buckets) / ((s[b] + 1) * (big_t + n_buckets)))) for b in s}
    out = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = sorted((i for i in found if found[i][0] >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(long_enough[:percent * len(long_enough) // 100], 1):
        out[i][3] = rank
    return out


def documents():
    rng = random.Random(5)
    words = ["Kraft", "werk", "Über", "strom", "x1", "naïve", "日本", "A", "the", "n" * 70, "n" * 70 + "m", "ÅNGSTRÖM"]
    texts = [rng.choice([" ", ", ", "\n", "--", "\0"]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " \t,", "one", "0", "\0\x001 \0001", "word " * 3000, "`tick` {brace} @at[", "\x85a\xa0b"]
    return list(enumerate(texts))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "BLOCK_BYTES", 700)
    docs, target = documents(), ["The strom werk strom", None, "werk x1"]
    got = resample(spark.createDataFrame([("x", t, i) for i, t in docs], SCHEMA),
                   spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, longest, 500, 7)
    assert {r["doc_id"]: list(r)[1:] for r in got.collect()} == expected(docs, target, 30, 20, longest, 500, 7)


def test_target_like_documents_are_drawn(spark):
    rng = random.Random(1)
    topics = {0: ["turbine", "grid", "volt"], 1: ["bread", "flour", "oven"]}
    docs = [("x", " ".join(rng.choices(topics[i % 5 == 0] + ["and", "of"], k=40)), i) for i in range(400)]
    target = spark.createDataFrame([("bread and flour of oven " * 20,)], "text string")
    drawn = [r["doc_id"] for r in resample(spark.createDataFrame(docs, SCHEMA), target).where("rank is not null").collect()]
    assert len(drawn) == 40 and all(i % 5 == 0 for i in drawn)


def test_repeated_rows_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    rows = spark.createDataFrame([("x", "a b " * 20, 1)] * 20, SCHEMA)
    assert sorted(r["rank"] or 0 for r in resample(rows, target).collect()) == [0] * 18 + [1, 2]
    assert resample(rows.limit(0), target).count() == 0
