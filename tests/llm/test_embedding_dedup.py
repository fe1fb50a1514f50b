"""Links and groups of embeddings against all pairs."""

import numpy as np
import pytest

from voltaframe.llm import embedding_dedup
from voltaframe.llm.embedding_dedup import SmallWorld, audit, compared, embedding_links, searched, unit

SCHEMA = "n_links string, embedding array<float>, vec_id long"


def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(400, 24))
    rows = [c + rng.normal(size=24) * 0.02 for c in centres[:20] for _ in range(3)] + list(centres)
    rows += [centres[30] + rng.normal(size=24) * 0.15 for _ in range(300)] + [centres[31]] * 40 + [-centres[31]]
    step = rng.normal(size=24)
    rows += [centres[40] + step * i * 0.2 for i in range(30)]
    rng.shuffle(rows)
    out = [(int(i), [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 0.0], [2.0, 0.1]]
    return out + [(5000 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("shard_nodes", [embedding_dedup.SHARD_NODES, 150])
def test_links_match_all_pairs(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(embedding_dedup, "SHARD_NODES", shard_nodes)
    monkeypatch.setattr(embedding_dedup, "BLOCK_NODES", shard_nodes // 3)
    rows = vectors()
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_links(
        spark.createDataFrame([("x", v, i) for i, v in rows], SCHEMA)).collect()}
    usable = [(i, v) for i, v in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v for _, v in usable], "f8")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in range(len(x)):
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            break
        label = new
    want = {i: (0, i, True) for i, _ in rows}
    want |= {i: (int(near[k].sum()) - 1, usable[label[k]][0], label[k] == k) for k, (i, _) in enumerate(usable)}
    want |= {5006: (1, 5006, True), 5007: (1, 5006, False)}
    assert len(got) == len(rows)
    found = sum(got[i][0] for i in got) / sum(w[0] for w in want.values())
    assert 0.99 <= found <= 1
    assert np.mean([got[i] == want[i] for i in want]) > 0.99
    assert all(got[i] == want[i] for i in range(5000, 5008))


def test_audit_is_not_deceived_by_a_dense_group(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TOP_NODES", 16)
    rng = np.random.default_rng(1)
    pairs = np.repeat(rng.normal(size=(1500, 16)), 2, axis=0) + rng.normal(size=(3000, 16)) * 0.05
    dense = rng.normal(size=16) + rng.normal(size=(400, 16)) * 0.05
    nodes = unit(np.concatenate([pairs, dense]))
    graph = SmallWorld(nodes)
    graph.beam = 1  # finds a dense group's members, but one of two links of a pair at best
    audit(graph, nodes, 0.9)
    sparse = nodes[:3000].astype("f4")
    true = len(compared(graph, sparse, 0.9)[0])
    assert graph.beam > 1 and len(searched(graph, sparse, 0.9)[0]) >= 0.96 * true


def test_empty_table(spark):
    assert embedding_links(spark.createDataFrame([], SCHEMA)).count() == 0
