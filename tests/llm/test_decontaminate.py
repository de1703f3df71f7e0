import random
import re

from orderscope.llm.decontaminate import find_benchmark


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_search(text, items):
    found, hit, who = words(text), set(), set()
    for item, other in items:
        own = words(other)
        size = min(10, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(found) - size + 1):
                if found[at : at + size] == own[start : start + size]:
                    hit |= set(range(at, at + size))
                    who.add(str(item))
    return len(found), hit, sorted(who)


def test_search_matches_brute_force(spark):
    rng = random.Random(6)
    passage = lambda n: " ".join(rng.choice(["to", "be", "or", "É7", "not"]) for _ in range(n))
    items = [(i, passage(rng.choice([1, 3, 9, 10, 11, 30]) if i > 3 else 25)) for i in range(12)] + [(90, None), (91, "!?"), (None, "a text without an id"), (5, "Another text, of the same item; it has more than ten words in all.")]
    docs = [(i, passage(80) + ". " + (rng.choice(items)[1] or "").upper() + "\n" + passage(20)) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "to"), (54, "It is a text without an id."), (53, (items[0][1] + " ") * 40), (53, (items[0][1] + " ") * 40)]
    df = spark.createDataFrame([(*d, 3) for d in docs], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_words in (2_000_000, 60):
        found = find_benchmark(df, benchmark, part_words=part_words)
        # However many parts there are, a task holds the windows of one.
        assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
        rows = found.collect()
        assert len(rows) == len(docs)
        for r in rows:
            spans = {i for s in r.hit_spans for i in range(s.start, s.end)}
            assert (r.n_words, spans, r.hit_items) == slow_search(r.text, items)
    assert find_benchmark(df.limit(0), benchmark).collect() == []
    assert all(not r.hit_items for r in find_benchmark(df, benchmark.limit(0)).collect())
