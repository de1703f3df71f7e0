import math
from collections import Counter

import numpy as np

from orderscope.llm import text_model
from orderscope.llm.byte_trie import ByteTrie, shares
from orderscope.llm.text_model import END, ORDER, START, EarlierPieces, log_scores, pieces, score_texts


def plain_trie(text, order):
    """Probabilities by the definition: escapes, and exclusion of the bytes seen in longer contexts."""
    counts = [Counter(text[i - k : i + 1] for i in range(k, len(text))) for k in range(order + 1)]

    def p(context, byte, k):
        if k < 0:
            return 1 / 256
        seen = {g[-1]: n for g, n in counts[k].items() if g[:-1] == context[len(context) - k :]}
        total = sum(seen.values())
        if not total:
            return p(context, byte, k - 1)
        if byte in seen:
            return (seen[byte] - 0.5) / total
        return 0.5 * len(seen) / total * p(context, byte, k - 1) / (1 - sum(p(context, s, k - 1) for s in seen))

    return counts, p


def test_trie_matches_the_definition_and_sums_to_one():
    text, order = b"abracadabra alakazam abra", 3
    counts, p = plain_trie(text, order)
    shares = []
    for k, level in enumerate(counts):
        keys = sorted(level)
        total = Counter()
        for g, n in level.items():
            total[g[:-1]] += n
        shares.append((np.array([int.from_bytes(g, "big") for g in keys], np.uint64), np.array([(level[g] - 0.5) / total[g[:-1]] for g in keys])))
    trie = ByteTrie(shares)
    for context in (b"abr", b"aka", b"zzz", b"zza", b"m a"):
        wanted = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        got = np.exp(trie.log_probability(wanted))
        assert np.isclose(got.sum(), 1) and np.allclose(got, [p(context, b, order) for b in range(256)])


def test_a_repeated_passage_costs_less_the_second_time():
    trie = ByteTrie([])
    passage = b"so it goes on and on again "
    once, twice = log_scores(trie, [*pieces(passage + END), *pieces(passage * 2 + END)])
    assert np.isclose(once, -math.log10(256) * (len(passage) + 1))
    assert twice > once * 1.6
    assert b"".join(p[7:] for p in pieces(passage * 9, 50)) == passage * 9


def test_pieces_of_a_text_know_what_came_before():
    rng = np.random.default_rng(6)
    text = bytes(rng.integers(97, 101, 300).astype(np.uint8)) * 3 + b"so it goes on" + bytes(rng.integers(97, 123, 200).astype(np.uint8)) * 2 + END
    trie, earlier, total = ByteTrie([]), EarlierPieces(), 0.0
    for piece in pieces(text, 130):
        total += log_scores(trie, [piece], earlier=earlier)[0]
        earlier.add(piece)
    assert np.isclose(total, log_scores(trie, [*pieces(text)])[0])


def test_a_passage_repeated_across_a_piece_border_costs_less(spark):
    rng = np.random.default_rng(7)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz ", np.uint8)
    half = letters[rng.integers(0, 27, text_model.PIECE - 1000)].tobytes().decode()
    df = spark.createDataFrame([(0, "short"), (1, half), (2, half + " " + half), (3, "short")], "k long, text string")
    score = {r.k: r.score for r in score_texts(df, df.limit(0)).collect()}
    assert score[2] > 1.1 * score[1] and score[0] == score[3]


def test_scores_and_baseline(spark):
    training = ["The cat sat on the mat."] * 30 + ["A dog ran.", None, ""]
    texts = {1: "the cat sat on the mat.", 2: "qzx vvv kkq", 3: None, 4: "", 5: "A\x0bDOG  ran.\n", 6: "x " * 5000}
    df = spark.createDataFrame([(k, t, 5.0) for k, t in texts.items()] + [(1, texts[1], 5.0)], "doc_id long, text string, score double")
    known = spark.createDataFrame([(t,) for t in training], "text string")
    rows = score_texts(df, known).collect()
    counts = Counter(w for t in training for w in [*(t or "").lower().split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == 7
    for r in rows:
        words = [*(texts[r.doc_id] or "").lower().split(), ""]
        assert (r.text, r.n_tokens, r.train_tokens) == (texts[r.doc_id], len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
    score = {r.doc_id: r.score for r in rows}
    assert score[2] / 12 < score[1] / 24 < 0 and score[3] == score[4]
    assert score_texts(df.limit(0), known).collect() == []
    assert math.isclose(score_texts(df.filter("doc_id = 4"), known.limit(0)).first().score, -math.log10(256))


def test_rare_grams_count_however_large_the_rest_is(spark, monkeypatch):
    monkeypatch.setattr(text_model, "GRAM_SHARE", 0.01)
    training = ["the cat sat on the mat."] * 50 + ["Zyx wvqk élan", "wvqk"]
    texts = ["the cat wvqk", "zyx wvqk élan zyx wvqk élan", "mat mat mat qqq", "的的"]
    counts = Counter()
    for t in training:
        data = START + t.encode().lower() + END
        counts.update(data[i - ORDER : i + 1] for i in range(len(START), len(data)))
    keys = np.array([int.from_bytes(g, "big") for g in counts], np.uint64)
    trie = ByteTrie(shares(keys, np.array(list(counts.values())), range(1, ORDER + 2)))
    df, known = spark.createDataFrame(list(enumerate(texts)), "k long, text string"), spark.createDataFrame([(t,) for t in training], "text string")
    got = {r.k: r.score for r in score_texts(df, known).collect()}
    assert np.allclose([got[k] for k in range(len(texts))], log_scores(trie, [p for t in texts for p in pieces(t.encode() + END)]))
