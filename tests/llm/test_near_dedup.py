"""Signatures against exact weighted similarity, groups against all pairs of small corpora."""

import random

import numpy as np

from voltaframe.llm.near_dedup import drop_near_duplicates, duplicate_groups, earliest_darts, shingle_sets

SCHEMA = "group_id string, doc_id long, text string, bucket int"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs_groups(rows):
    """Smallest reachable id over all pairs with a Jaccard similarity of at least 0.8."""
    ids = {doc_id: shingles(text) for _, doc_id, text, _ in rows}
    group = {i: i for i in ids}
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and ids[a] and ids[b]
             and len(ids[a] & ids[b]) >= 0.8 * len(ids[a] | ids[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(5, 200))) for _ in range(40)]
    base = rng.choices(words, k=300)
    for _ in range(60):  # a large group of near copies, each with its own edits
        copy = list(base)
        for at in rng.sample(range(300), 3):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    drift = rng.choices(words, k=200)
    for step in range(12):  # a chain: only neighbours are similar
        drift = list(drift)
        drift[step * 12: step * 12 + 8] = rng.choices(words, k=8)
        texts.append(" ".join(drift))
    texts += [texts[0]] * 50 + ["one two", "one  two", "two one", "", None, " \n", "x " * 30_000, "x " * 29_000]
    rng.shuffle(texts)
    return [("g", i * 7 % 1009, t, 1) for i, t in enumerate(texts)]


def test_signatures_estimate_weighted_similarity():
    base = [b"w%d" % i for i in range(400)]
    texts = [b" ".join(base), b" ".join(base[:330] + [b"z%d" % i for i in range(70)]), b" ".join(base * 2 + base[:100])]
    doc, element, count = shingle_sets(texts)
    weight = 1 + np.log(count)
    signature = earliest_darts(doc, element, weight, 3, 4000)
    sets = [dict(zip(element[doc == i].tolist(), weight[doc == i], strict=True)) for i in range(3)]
    for a, b in ((0, 1), (0, 2), (1, 2)):
        keys = sets[a].keys() | sets[b].keys()
        exact = (sum(min(sets[a].get(x, 0), sets[b].get(x, 0)) for x in keys)
                 / sum(max(sets[a].get(x, 0), sets[b].get(x, 0)) for x in keys))
        assert abs((signature[a] == signature[b]).mean() - exact) < 0.04


def test_groups_match_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([*rows, *rows[:5], ("g", None, rows[0][2], 1)], SCHEMA)
    got = {r["doc_id"]: r["group_id"] for r in duplicate_groups(docs).collect()}
    want = all_pairs_groups(rows)
    assert got == want
    kept = drop_near_duplicates(docs).collect()
    assert {r["doc_id"] for r in kept} == {i for i in want if want[i] == i} | {None}


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_text_meets_its_repetitions(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(150)) for _ in range(80)]
    rows = [("g", 2 * i + twice, " ".join([t] * (3 if twice else 1)), 1) for i, t in enumerate(texts) for twice in (0, 1)]
    got = {r["doc_id"]: r["group_id"] for r in duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i - i % 2 for i in range(160)}
