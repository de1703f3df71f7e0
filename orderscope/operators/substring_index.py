"""Substring matching of search tokens against texts as an equi-join.

A token ``t`` (characters ``[a-z0-9_]``, ``_`` matching any one character)
occurs in text ``s`` only if every ``_``-free piece of ``t`` is a literal
substring of ``s``.  So each text is exploded into its distinct short grams,
each token picks one anchor gram from a ``_``-free window
(the rarest one, by document frequency in a sample), the two sides are equi-joined on the
gram, and the survivors are verified with ``LIKE``.  A token made only of
``_`` anchors on the empty gram, which every text carries.

This replaces a tokens x texts nested loop by a shuffle join whose output is
bounded by the anchor's postings, so a selective token touches few texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.text import like_contains

#: Lengths of the grams that texts are looked up by. Texts of digits need longer ones to tell them apart.
GRAMS = (1, 2, 3)
LONG_GRAMS = (1, 2, 3, 6)
#: Texts that the rarity of grams is judged by. It decides which gram finds a token, not whether one does.
RARITY_SAMPLE = 20_000


def text_grams(texts: DataFrame, keys: list[str], text: str = "text", sizes: tuple[int, ...] = GRAMS) -> DataFrame:
    """Distinct ``(key, gram)`` rows for every gram of the given lengths of each
    text, plus the empty gram."""
    n = F.length(text)

    def grams_of(g: int) -> F.Column:
        def at(i: F.Column) -> F.Column:
            return F.substring(F.col(text), i, F.lit(g))

        return F.when(n >= g, F.transform(F.sequence(F.lit(1), n - g + 1), at)).otherwise(
            F.array().cast("array<string>")
        )

    exprs = [grams_of(g) for g in sizes]
    grams = F.array_distinct(F.concat(F.array(F.lit("")), *exprs))
    return texts.select(*keys, F.explode(grams).alias("gram"))


def token_anchor_options(tokens: DataFrame, sizes: tuple[int, ...] = GRAMS) -> DataFrame:
    """Candidate anchor grams per token: every window of the longest usable
    length that holds no ``_``; the empty gram if the token is all ``_``."""
    t = F.col("token")
    runs = F.filter(F.split(t, "_"), lambda r: F.length(r) > 0)
    longest = F.coalesce(F.array_max(F.transform(runs, lambda r: F.length(r))), F.lit(0))
    g = F.array_max(F.filter(F.array(F.lit(0), *map(F.lit, sizes)), lambda n: n <= longest))
    windows = F.flatten(
        F.transform(
            runs,
            lambda r: F.when(
                F.length(r) >= g,
                F.transform(F.sequence(F.lit(1), F.length(r) - g + 1), lambda i: F.substring(r, i, g)),
            ).otherwise(F.array().cast("array<string>")),
        )
    )
    opts = F.when(longest == 0, F.array(F.lit(""))).otherwise(
        F.filter(windows, lambda w: F.length(w) == g)
    )
    return tokens.select("token", F.explode(F.array_distinct(opts)).alias("gram"))


def substring_matches(tokens: DataFrame, texts: DataFrame, keys: list[str], text: str = "text", sizes: tuple[int, ...] = GRAMS) -> DataFrame:
    """All ``(token, *keys)`` rows where the token occurs in the text (LIKE sense).

    ``tokens`` has a ``token`` column; ``texts`` has the key columns and ``text``
    (one row per key).
    """
    tokens = tokens.select("token").where(F.col("token").isNotNull()).distinct()
    grams = text_grams(texts, keys, text, sizes)
    options = token_anchor_options(tokens, sizes)
    df = text_grams(texts.limit(RARITY_SAMPLE), keys, text, sizes).groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    anchors = (
        options.join(df, "gram", "left")
        .withColumn("df", F.coalesce("df", F.lit(0)))
        .groupBy("token")
        .agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"))
    )
    candidates = anchors.join(grams, "gram").select("token", *keys)
    verified = candidates.join(texts.select(*keys, F.col(text).alias("_text")), keys)
    return verified.where(like_contains(F.col("_text"), F.col("token"))).select("token", *keys)
