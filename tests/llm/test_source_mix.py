import random
from collections import Counter, defaultdict

from orderscope.llm.source_mix import mix_documents, repeat_documents, source_targets


def slow_targets(sizes):
    """Share by weight; what exceeds three times a source's size goes to the others by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, rest, open_ = {}, float(sum(sizes.values())), set(names)
    while True:
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 3.0 * sizes[s]
            rest -= target[s]
        open_ -= over


def test_targets_match_step_by_step_sharing(spark):
    rng = random.Random(8)
    for n in (1, 2, 5, 12):
        sizes = {(f"s{i}" if i else None): rng.choice([0, 10, 300, 5000]) for i in range(n)}
        got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
        want = slow_targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_a_text_above_the_budget_is_taken_if_that_comes_nearer(spark):
    df = spark.createDataFrame([(1, "w " * 35, "a"), (2, "w " * 9, "b"), (3, "w " * 30, "c"), (4, "w " * 500, "c")], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in mix_documents(df.filter("source != 'c'"), weights=(73, 27)).collect()}
    assert round(rows[1].target, 1) == 32.1 and rows[1].taken == 35
    far = {r.doc_id: r.taken for r in mix_documents(df.filter("source = 'c' or source = 'a'"), weights=(6, 3)).collect()}
    assert far == {1: 105, 3: 30, 4: 500}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(9)
    docs = [(i, "w " * (rng.choice([3, 40, 40, 900]) if i % 9 else 0), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(600)] + [(999, None, "d")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, size int")
    rows = mix_documents(df).collect()
    size = {i: (t or "").count("w") for i, t, _ in docs}
    source = {i: s for i, _, s in docs}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == size[r.doc_id] and r.taken in {k * r["size"] for k in range(4)}
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(rows) == 601 and all(abs(taken[s] - target[s]) <= 450 for s in target)  # half the longest text
    assert sorted(mix_documents(df).collect()) == sorted(rows)
    copies = Counter(r.doc_id for r in repeat_documents(df).collect())
    assert {r.doc_id: r.taken // r["size"] for r in rows if r.taken} == dict(copies)
    assert mix_documents(df.limit(0)).collect() == [] and repeat_documents(df.limit(0)).collect() == []
