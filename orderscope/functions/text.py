"""Name normalization, search tokens and the search blob as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderscope.functions.fold import fold_ascii

# White space as Python's str.isspace() sees it on ASCII text (Java's \s lacks \x1c-\x1f).
_WS = "\\t\\n\\x0B\\f\\r \\x1c-\\x1f"

# Abbreviation variants inserted after a search token, in this order.
TOKEN_VARIANTS: dict[str, list[str]] = {
    "st": ["saint"],
    "saint": ["st"],
    "hosp": ["hospital"],
    "med": ["medical", "medicine"],
    "ctr": ["center", "centre"],
    "univ": ["university"],
    "gen": ["general"],
}

# Free-text words that never gate a search (they still score).
STOP_WORDS = [
    "find", "show", "get", "give", "list", "display", "fetch", "pull", "me", "my", "the", "for",
    "and", "with", "from", "about", "what", "where", "when", "how", "any", "all", "need", "want",
    "can", "please", "orders", "order", "recent", "latest", "last", "look", "looking", "search",
    "check", "tell", "update", "info",
]

# Facility alias rules: case-sensitive replace-all, applied in this order.
ALIAS_RULES = [
    ("St.", "Saint"),
    ("Hospital", "Hosp"),
    ("Medical Center", "Med Ctr"),
    ("Center", "Ctr"),
    ("University", "Univ"),
    ("Memorial", "Mem"),
    ("Regional", "Reg"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Plain normalization: lower-case, non ``[a-z0-9\\s]`` to space, collapse, trim.

    Accents are not folded, so ``'Clínica'`` becomes ``'cl nica'``.
    """
    c = _col(c)
    s = F.regexp_replace(F.lower(c), "[^a-z0-9\\s]", " ")
    s = F.regexp_replace(s, "\\s+", " ")
    return F.trim(s)


def normalize_folded(c: Column | str) -> Column:
    """Accent-folding normalization: NFKD, drop non-ASCII, lower-case,
    characters other than letters, digits, ``_`` and white space to spaces,
    collapse white space, trim."""
    c = _col(c)
    s = F.lower(fold_ascii(c))
    s = F.regexp_replace(s, f"[^A-Za-z0-9_{_WS}]", " ")
    s = F.regexp_replace(s, f"[{_WS}]+", " ")
    return F.regexp_replace(s, f"^[{_WS}]+|[{_WS}]+$", "")


def fold_unstripped(c: Column | str) -> Column:
    """The folding used to compare result names: like normalize_folded but
    without collapsing or trimming white space."""
    c = _col(c)
    s = F.lower(fold_ascii(c))
    return F.regexp_replace(s, f"[^A-Za-z0-9_{_WS}]", " ")


def tokenize(c: Column | str) -> Column:
    """Folded tokens of two or more characters, in order; null gives ``[]``."""
    parts = F.split(normalize_folded(_col(c)), " ")
    toks = F.filter(parts, lambda t: F.length(t) >= 2)
    return F.coalesce(toks, F.array().cast("array<string>"))


def expand_tokens(arr: Column | str) -> Column:
    """Insert abbreviation variants after each token, keep first occurrences."""
    arr = _col(arr)

    def variants(t: Column) -> Column:
        expr = None
        for key, extra in TOKEN_VARIANTS.items():
            value = F.array(*[F.lit(x) for x in [key, *extra]])
            expr = F.when(t == key, value) if expr is None else expr.when(t == key, value)
        return expr.otherwise(F.array(t))

    return F.array_distinct(F.flatten(F.transform(arr, variants)))


def drop_stop_words(arr: Column | str) -> Column:
    """Remove the stop words, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(_col(arr), lambda t: ~F.array_contains(stop, t))


def facility_alias(c: Column | str) -> Column:
    """Common alias of a facility name by the fixed abbreviation rules; ``' Inc.'``
    is appended when no rule changed the name."""
    c = _col(c)
    s = c
    for old, new in ALIAS_RULES:
        s = F.replace(s, F.lit(old), F.lit(new))
    return F.when(s == c, F.concat(c, F.lit(" Inc."))).otherwise(s)


def search_blob(*cols: Column | str) -> Column:
    """Lower-cased, single-space-joined text of the columns, nulls as ``''``."""
    return F.lower(F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("")) for c in cols]))


def like_contains(text: Column, token: Column) -> Column:
    """``text`` contains ``token``, where ``_`` in the token matches any one character.

    Tokens hold only ``[a-z0-9_]``, so no other LIKE metacharacter can occur.
    Null text never matches.
    """
    wild = F.like(text, F.concat(F.lit("%"), token, F.lit("%")))
    return F.coalesce(F.when(F.contains(token, F.lit("_")), wild).otherwise(F.contains(text, token)), F.lit(False))


def count_like_hits(tokens: Column, text: Column) -> Column:
    """How many tokens (repeats included) occur in ``text`` in the LIKE sense."""
    return F.size(F.filter(tokens, lambda t: like_contains(text, t)))
