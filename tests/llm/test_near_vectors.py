import numpy as np

from orderscope.llm.near_vectors import find_links, near_vectors
from orderscope.llm.small_world import SmallWorld


def clustered(rng, n, dims=32):
    x = rng.normal(size=(n, dims))
    for at in range(0, n // 2, 5):  # groups of five near copies, at various distances
        x[at + 1 : at + 5] = x[at] + rng.normal(size=(4, dims)) * rng.uniform(0.05, 0.6)
    x[-60:] = x[-1] + 0.1 * rng.normal(size=(60, dims))
    return x


def test_pairs_are_found_from_either_end():
    x = clustered(np.random.default_rng(1), 3000)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = {(int(i), int(j)) for i, j in zip(*np.nonzero(np.triu(x @ x.T >= 0.9, 1)))}
    query, member = find_links(SmallWorld(x), x, x, 32, 0.9)
    found = {(int(min(p)), int(max(p))) for p in zip(query, member) if p[0] != p[1]}
    assert found <= true and len(found) >= 0.98 * len(true)


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("orderscope.llm.near_vectors.CHUNK", 7)
    x = clustered(np.random.default_rng(2), 500)
    x[10] = x[400]
    odd = [(1001, None), (1002, []), (1003, [0.0] * 32), (1004, [float("nan")] * 32), (1005, [None] + [1.0] * 31), (1006, [1.0, 2.0]), (1007, [2.0, 4.0])]
    rows = [(int(i), v.tolist()) for i, v in enumerate(x)] + odd
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, component_id string")
    got = {r.vec_id: r for r in near_vectors(df).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    component = np.arange(500)
    for _ in range(500):
        component = np.where(near, component[None], 500).min(1)
    assert len(got) == 507
    assert [got[i].n_links for i in range(500)] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(500)] == component.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(1001, 1006))
    assert (got[1006].n_links, got[1007].component_id, got[1007].kept) == (1, 1006, False)
    assert near_vectors(df.limit(0)).collect() == []


def test_keys_may_be_null_or_repeat(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.1]), (5, [1.0, 0.05]), (5, [0.0, 1.0]), (None, [-1.0, 0.0]), (None, None)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 2, 5, False)] * 2 + [(5, 2, 5, True), (5, 0, 5, True)] + [(None, 0, None, False)] * 2, key=str
    )
