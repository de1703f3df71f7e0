import random

import numpy as np
import xxhash

from orderscope.llm.components import connected_components
from orderscope.llm.simhash import fingerprint, near_duplicates, near_pairs


def slow_fingerprint(text, k=3):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    codes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(c >> b & 1 for c in codes) * 2 > len(codes))


def slow_components(codes, most):
    groups = {k: {k} for k in codes}
    keys = list(codes)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (codes[a] ^ codes[b]).bit_count() <= most and groups[a] is not groups[b]:
                joined = groups[a] | groups[b]
                for k in joined:
                    groups[k] = joined
    return {k: min(g) for k, g in groups.items()}


def test_fingerprint_matches_the_plain_definition():
    for text in [None, "", "  \n", "One", "one two", "a b c", "The the THE the", "x\ty\x0bz é ü ß " * 30]:
        assert fingerprint(text) == slow_fingerprint(text)


def test_bit_sliced_comparison_finds_exactly_the_near_pairs():
    rng = random.Random(5)
    codes, group = [], []
    for g, size in enumerate([1, 2, 70, 3, 1, 200, 64]):
        center = rng.getrandbits(64)
        for _ in range(size):
            codes.append(center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
            group.append(g)
    for most in range(4):
        found = {(int(i), int(j)) for a, b in near_pairs(np.array(codes, np.uint64), np.array(group), most) for i, j in zip(a, b)}
        n = len(codes)
        assert found == {(i, j) for i in range(n) for j in range(i + 1, n) if group[i] == group[j] and (codes[i] ^ codes[j]).bit_count() <= most}


def test_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    texts = {}
    for n in range(0, 240, 4):
        base = [rng.choice(words) for _ in range(rng.choice([2, 60, 300]))]
        for m in range(4):
            changed = list(base)
            if m > 1:
                changed[rng.randrange(len(base))] = rng.choice(words)
            texts[1000 - n - m] = " ".join(changed)
    texts |= {1: None, 2: "", 3: " "}
    monkeypatch.setattr("orderscope.llm.simhash.CHUNK", 3)
    rows = [(k, t, "clash") for k, t in texts.items()]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    codes = {k: slow_fingerprint(t) for k, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{c:016x}" for k, c in codes.items()}
    assert {r.doc_id: r.component_id for r in got} == slow_components(codes, 3)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(df).collect()] == [3, 3, 3]
    assert near_duplicates(df.limit(0)).collect() == []
    odd = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "e f g"), (None, "e f g"), (7, "h i j k l")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(odd).collect()) == [(0, 0), (0, 0), (0, 7), (7, 7), (7, 7)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(200, 5), (200, 201), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {200: 5, 201: 5}
