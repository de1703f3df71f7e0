import numpy as np

from orderscope.llm.hard_negatives import hard_negatives


def brute_force(rows, every, positives, negatives, low, high, scale):
    w = {i: np.floor(np.asarray(v, float) * scale).astype(int) for i, _, v in rows}
    label = {i: c for i, c, _ in rows}
    out = []
    for a in w:
        if a % every:
            continue
        order = sorted((-int(w[a] @ w[i]), i) for i in w if i != a)
        for s, p in [(s, i) for s, i in order if label[i] == label[a]][:positives]:
            fits = [(n, i) for n, i in order if label[i] != label[a] and -s * low <= -n * 100 <= -s * high][:negatives]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 6))
    labels = rng.integers(0, 6, 700)
    x = (centres[labels] + 0.8 * rng.normal(size=(700, 6))).round(2)
    x[200:430], labels[200:430] = x[0], rng.integers(0, 2, 230)  # a third of all rows are copies, of two labels
    rows = [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, x))]
    odd = [(800, None, [1.0] * 6), (810, 1, None), (820, 1, [None] * 6), (830, 1, [float("nan")] * 6), (None, 1, [1.0] * 6), (840, 1, []), (850, 77, [1.0] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, anchor_id int")
    got = sorted(map(tuple, hard_negatives(df, anchor_every=10).collect()))
    assert got == brute_force(rows + odd[-1:], 10, 5, 10, 30, 90, 256)
    assert {r[2] for r in got} >= {1, 10}
    assert hard_negatives(df.limit(0)).collect() == []


def test_positives_that_do_not_score_have_no_window(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [-1.0, 0.0]), (2, 1, [0.0, 1.0]), (3, 2, [0.0, 5.0]), (4, 2, [-0.5, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert [tuple(r) for r in hard_negatives(df).collect()] == [(0, 2, 1, 3, 0, 0)]
