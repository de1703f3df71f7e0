import random

from orderscope.functions.text import like_contains
from orderscope.operators.substring_index import substring_matches
from pyspark.sql import functions as F


def like(text, token):
    if text is None:
        return False
    n = len(token)
    for i in range(len(text) - n + 1):
        if all(t == "_" or t == c for t, c in zip(token, text[i:i + n])):
            return True
    return False


def test_matches_equal_brute_force(spark):
    rng = random.Random(7)
    alphabet = "ab_ "
    texts = [(i, "".join(rng.choice("abc ") for _ in range(rng.randint(0, 12)))) for i in range(40)]
    texts.append((40, None))
    tokens = sorted({"".join(rng.choice(alphabet.strip()) for _ in range(rng.randint(2, 5))) for _ in range(60)})
    tokens += ["__", "st", "a_b"]
    tdf = spark.createDataFrame([(t,) for t in tokens], "token string")
    xdf = spark.createDataFrame(texts, "k int, text string")
    got = {(r.token, r.k) for r in substring_matches(tdf, xdf, ["k"]).collect()}
    want = {(t, k) for t in set(tokens) for k, s in texts if like(s, t)}
    assert got == want


def test_like_contains_wildcard(spark):
    r = spark.createDataFrame([("anselmor anshail", "anselmor_anshail")], "s string, t string").select(
        like_contains(F.col("s"), F.col("t")).alias("m")).first()
    assert r.m is True
