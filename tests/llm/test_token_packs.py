import random
from collections import defaultdict

import numpy as np

from orderscope.llm.token_packs import best_fit, default_ranks, encode, pack_tokens, tokenizer, unpack


def slow_best_fit(sizes, most):
    rows, room = [], []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [r for r in range(len(rows)) if room[r] >= sizes[i]]
        r = min(fits, key=lambda r: room[r]) if fits else len(rows)
        if r == len(rows):
            rows.append([])
            room.append(most)
        rows[r].append(i)
        room[r] -= sizes[i]
    return rows, sorted(room)


def test_best_fit_uses_the_tightest_row():
    rng = random.Random(3)
    for most in (1, 7, 64, 100):
        sizes = [rng.randint(1, most) for _ in range(300)]
        rows = best_fit(sizes, most)
        assert sorted(i for r in rows for i in r) == list(range(300))
        assert sorted(most - sum(sizes[i] for i in r) for r in rows) == slow_best_fit(sizes, most)[1]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr("orderscope.llm.token_packs.POOL_TOKENS", 300)
    texts = {1: "Hello there.\n", 2: None, 3: "", 4: "ñandú 日本 <|endoftext|> " * 60, 5: "a", 6: "word " * 500}
    df = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, ids string")
    width = 64
    rows = pack_tokens(df, default_ranks(), width=width).collect()
    parts = defaultdict(dict)
    for row in rows:
        assert len(row.ids) == len(row.positions) == 2 * width and row.cu_seqlens[-1] == row.n_tokens <= width
        places = np.frombuffer(row.positions, "<u2")
        for (doc, part, ids), start in zip(unpack(row, width), row.cu_seqlens):
            assert places[start : start + len(ids)].tolist() == list(range(len(ids)))
            parts[doc][part] = ids.tolist()
    encoding, end = tokenizer(open(default_ranks(), "rb").read())
    for key, text in texts.items():
        ids = [i for _, p in sorted(parts[key].items()) for i in p]
        assert ids[-1] == end and end not in ids[:-1] and encoding.decode(ids[:-1]) == (text or "")
    assert pack_tokens(df.limit(0), default_ranks()).collect() == []


def test_long_white_space_is_encoded_as_the_pattern_would():
    encoding, _ = tokenizer(open(default_ranks(), "rb").read())
    for space in (" ", "\n", "　"):
        for text in (space * 110_000, "a" + space * 110_000 + "b c" + space * 101_000 + "\n1"):
            assert encode(encoding, text) == encoding.encode_ordinary(text)
    text = "a" + " " * 2_000_000 + "b" + "\n" * 2_000_000
    assert encoding.decode(encode(encoding, text)) == text
