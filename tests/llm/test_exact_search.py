import numpy as np

from orderscope.llm.exact_search import BlockIndex, top_scores


def brute_force(ids, x, every, k, scale=64):
    w = np.floor(np.asarray(x, float) * scale).astype(int)
    rows = []
    for i, q in zip(ids, w):
        if i % every == 0:
            others = sorted((-int(v @ q), int(j)) for j, v in zip(ids, w) if j != i)[:k]
            rows += [(i, rank, j, -s) for rank, (s, j) in enumerate(others, 1)]
    return sorted(rows)


def test_blocks_are_left_out_without_loss():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16)) * 8
    x = np.floor(np.repeat(centres, 100, 0) + rng.normal(size=(2000, 16)))
    x[5:40] = x[4]  # ties
    ids = rng.permutation(2000)
    index = BlockIndex(ids, x, 50)
    query, found, score = index.search(ids[:100], x[:100], 7)
    assert index.scored < 0.5 * 100 * 2000
    for q in range(100):
        best = sorted((-int(s), int(i)) for s, i in zip(x @ x[q], ids) if i != ids[q])[:7]
        assert [(-int(s), int(i)) for s, i in zip(score[query == q], found[query == q])] == best


def test_results_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 8)).round(2)
    x[100:300] = x[0]  # a third of all rows are copies
    odd = [(1000, None), (1020, []), (1040, [None] * 8), (1060, [float("inf")] * 8), (None, [1.0] * 8), (1080, [1.0, 2.0]), (1083, [3.0, -1.0]), (1080, [9.0, 9.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    got = sorted(map(tuple, top_scores(df).collect()))
    short = [(1080, 1, 1083, 64 * 192 - 128 * 64)]
    assert got == brute_force(range(600), x, 20, 20) + short
    assert top_scores(df.limit(0)).collect() == []


def test_few_rows_give_short_results(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1e300])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id) for r in top_scores(df).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
