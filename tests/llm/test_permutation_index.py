"""Neighbours found by the permutation index against a comparison of all vectors."""

import numpy as np
import pytest

from voltaframe.llm import permutation_index
from voltaframe.llm.permutation_index import nearest_neighbours

SCHEMA = "rank string, embedding array<float>, vec_id long"


def frame(spark, rows):
    return spark.createDataFrame([("x", v, i) for i, v in rows], SCHEMA)


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return out


def expected(rows, query, k):
    own = np.array(query[1], "f8")
    near = sorted((float(np.sqrt(((np.array(v, "f8") - own) ** 2).sum())), i) for i, v in rows if i != query[0] and len(v) == len(own))
    return [(rank, i, score) for rank, (score, i) in enumerate(near[:k], 1)]


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_BYTES", 500 * 32 * 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 32))
    x = np.concatenate([centres[rng.integers(0, 30, 1500)] + rng.normal(size=(1500, 32)) * 0.6, rng.normal(size=(900, 32)),
                        centres[0] + rng.normal(size=(600, 32)) * 0.01]).astype("f4")
    rng.shuffle(x)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = found(nearest_neighbours(frame(spark, rows), "vec_id % 20 = 0"))
    want = {i: expected(rows, (i, v), 10) for i, v in rows if i % 20 == 0}
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    hits = [len({i for _, i, _ in got[q]} & {i for _, i, _ in want[q]}) / 10 for q in want]
    assert np.mean(hits) > 0.95
    assert all(score == pytest.approx(dict((i, s) for _, i, s in expected(rows, rows[q], 3000))[i]) for q in (0, 20) for _, i, score in got[q])


def test_copies_ties_and_odd_vectors(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(60)]
    odd = [(100, None), (120, []), (140, [0.0, 0.0]), (160, [float("nan"), 1.0]), (180, [float("inf"), 1.0]), (200, [None, 1.0]),
           (220, [1.0, 2.0, 3.0]), (240, [1.0]), (241, [4.0]), (None, [1.0, 1.0])]
    got = found(nearest_neighbours(frame(spark, rows + odd + rows[:2]), "vec_id % 20 = 0", 10))
    usable = rows + [(220, [1.0, 2.0, 3.0]), (240, [1.0]), (241, [4.0])]
    want = {i: expected(usable, (i, v), 10) for i, v in usable if i % 20 == 0}
    assert got == {i: w for i, w in want.items() if w}
    assert found(nearest_neighbours(frame(spark, rows).limit(0), "vec_id % 20 = 0")) == {}
