"""Word measures against a plain count, and the compression bands on made-up noise and repetition."""

import random
import re
from collections import Counter

import pytest

from voltaframe.llm.quality import keep_good_documents, quality_report

SCHEMA = "text string, kept string, doc_id long"


def prose(seed, n=400):
    rng = random.Random(seed)
    letters = "etaoinshrdlucmfwypvbgk"
    lexicon = ["".join(rng.choices(letters, range(22, 0, -1), k=rng.randrange(2, 9))) for _ in range(500)]
    return " ".join(rng.choices(lexicon, range(500, 0, -1), k=n))


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered))


NOISE = "".join(random.Random(1).choices([chr(i) for i in range(33, 127)] + [" "] * 12, k=20_000))
TEXTS = [None, "", " ", "one", "a b c a b c", "a a a a", "x\xa0y z\x1cw\x85v", "é # é # é #\n\né # é # é #\n \n",
         prose(1), prose(2, 20_000), "same words here " * 3000, NOISE, prose(3) + NOISE, "x" * 100_000,
         "\n".join(f"{i} {prose(i, 6)}" for i in range(40)) + "\n0 a\n0 a"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(t, "kept", i) for i, t in enumerate([*TEXTS, TEXTS[8]])], SCHEMA)


def test_measures_and_verdicts(docs):
    got = {r["doc_id"]: r for r in quality_report(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        want = plain(text or "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, i
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert [i for i in got if got[i]["kept"]] == [8, 9, 14, 15]
    assert not got[11]["base_failed"] and not got[12]["base_failed"]  # only their compression gives the noise away


def test_filter_agrees_with_report(docs):
    kept = keep_good_documents(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [8, 9, 14, 15]
    assert quality_report(docs.limit(0)).count() == keep_good_documents(docs.limit(0)).count() == 0


def test_labels_narrow_the_bands(spark):
    """Made-up prose with a sign behind every word compresses better than prose, but far less than repetition."""
    good = [prose(i, 100 + 17 * i % 3000) for i in range(600)]
    signs = [" ".join(w + "#%&$"[len(w) % 4] * 3 for w in prose(i, 400 + 50 * i).split()) for i in range(40)]
    docs = spark.createDataFrame([(t, "", i) for i, t in enumerate(good + signs)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(300)] + [(i, 0) for i in range(600, 610)], "doc_id long, quality int")
    assert keep_good_documents(docs).count() == 640
    kept = {r["doc_id"] for r in keep_good_documents(docs, labels).collect()}
    assert kept == {r["doc_id"] for r in quality_report(docs, labels).where("kept").collect()}
    assert len(kept & set(range(300, 600))) >= 297 and not kept & set(range(610, 640))
    assert keep_good_documents(docs, labels.limit(0)).count() == 640


def test_every_good_text_shapes_the_bands(spark):
    """One unusual text among thousands and one unusual stretch of a long text, all made up, let others like them stay."""
    def signs(seed, size):
        return " ".join(w + "#%&$"[len(w) % 4] * 6 for w in prose(seed, size // 4).split())[:size]

    common = [prose(i)[:800] for i in range(50)] * 100
    common[2584] = signs(1, 800)
    long = prose(2, 120_000)[:120 * 4096]
    texts = [*common, long[:3 * 4096] + signs(3, 4096) + long[4 * 4096:], signs(4, 800), signs(5, 4 * 4096)]
    labels = spark.range(5001).selectExpr("id AS doc_id", "1 AS quality")

    def kept(texts):
        docs = spark.createDataFrame([(t, "", i) for i, t in enumerate(texts)], SCHEMA)
        return {r["doc_id"] for r in quality_report(docs, labels).where("kept").collect()}

    assert kept(texts) == set(range(5003))
    texts[2584], texts[5000] = common[0], long
    assert kept(texts) == set(range(5001))
