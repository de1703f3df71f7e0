import datetime as dt
import random

from orderscope.operators.reuse import reuse_reranks


def slow_reuse(rows, ttl):
    out, entries = {}, {}
    for at, rid, key in sorted(rows):
        made = entries.get(key)
        if made and (at - made[0]).total_seconds() <= ttl:
            out[rid] = made[1]
        else:
            entries[key], out[rid] = (at, rid), None
    return out


def test_reuse_equals_a_plain_loop(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 11, 1)
    rows = []  # made-up reranks; one key holds most of them
    for i in range(900):
        request = 0 if i % 3 else rng.randrange(1, 40)
        step = rng.choice([0, 600, 1200, rng.randrange(90_000), rng.randrange(90_000)])
        rows.append((start + dt.timedelta(seconds=step), f"m{rng.randrange(10**9):09}", request))
    pools = spark.createDataFrame([(rid, at, f"q{key}", [f"o{key}"], 5) for at, rid, key in rows], "response_id string, created_at timestamp_ntz, request_id string, pool_ids array<string>, top_n int")
    texts = spark.createDataFrame([(f"q{k}", f"text {k}") for k in range(40)], "request_id string, query_text string")
    for ttl in (600, 60):
        assert {r.response_id: r.reused_from for r in reuse_reranks(pools, texts, ttl).collect()} == slow_reuse(rows, ttl)
    assert reuse_reranks(pools.limit(0), texts).collect() == []
