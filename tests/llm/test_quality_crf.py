import itertools
import random

import numpy as np

from orderscope.llm.quality_crf import Chains, _sigmoid, fit_quality, score_quality


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 1, 5, 2])
    own, turns = rng.normal(size=11), rng.normal(size=(2, 2))
    ahead, behind = Chains(lengths).log_odds(own, turns)
    start = 0
    for n in lengths:
        weight = {
            s: np.exp(sum(own[start + i] * s[i] for i in range(n)) + sum(turns[a, b] for a, b in zip(s, s[1:])))
            for s in itertools.product((0, 1), repeat=int(n))
        }
        for i in range(n):
            good = sum(w for s, w in weight.items() if s[i]) / sum(weight.values())
            assert np.isclose(_sigmoid(ahead + behind)[start + i], good)
        start += n


def test_held_out_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 9)))
    line = lambda bad: " ".join(word() + ("$$$" if bad else "") for _ in range(rng.randint(3, 15))) + "."
    texts = [(i, "\n".join(line(i % 4 == 0) for _ in range(rng.randint(1, 8))), i % 4 != 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in texts], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in texts], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert sum((scores[i] >= 0.3) == good for i, _, good in texts) >= 398
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x" * 300_000), (4, "\n" * 3000)], "doc_id long, text string")
    rows = score_quality(odd, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(odd.limit(0), model).collect() == []
    assert [r.score for r in score_quality(odd, fit_quality(docs, labels.limit(0))).collect()] == [0.5] * 5
