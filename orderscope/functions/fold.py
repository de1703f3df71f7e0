"""Accent folding as JVM expressions.

Spark has no Unicode normalization function, so the fold "NFKD, then delete
non-ASCII" is rebuilt per character from Python's ``unicodedata`` at import:
decomposition is per code point and the canonical reordering only moves
combining marks, which are non-ASCII and deleted anyway, so folding each
character on its own gives the same string as folding the whole text.

* characters whose fold is one ASCII character go through one ``translate``;
* characters whose fold is several ASCII characters (ligatures, fractions,
  roman numerals, ...) are looked up in one constant map, character by
  character, only on the rows that contain such a character;
* every other non-ASCII character is deleted.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=1)
def _tables() -> tuple[str, str, tuple[tuple[str, str], ...], str]:
    single_from: list[str] = []
    single_to: list[str] = []
    multi: dict[str, list[int]] = {}
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(folded) == 1:
            single_from.append(ch)
            single_to.append(folded)
        elif len(folded) > 1:
            multi.setdefault(folded, []).append(cp)
    rules = tuple((out, tuple(chr(cp) for cp in cps)) for out, cps in sorted(multi.items()))
    all_multi = sorted(cp for cps in multi.values() for cp in cps)
    multi_class = "[" + "".join(f"\\x{{{cp:X}}}" for cp in all_multi) + "]"
    return "".join(single_from), "".join(single_to), rules, multi_class


def _expand_multi(c: Column, rules) -> Column:
    pairs = [F.lit(x) for out, chars in rules for ch in chars for x in (ch, out)]
    table = F.create_map(*pairs)
    chars = F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    return F.array_join(F.transform(chars, lambda ch: F.coalesce(F.try_element_at(table, ch), ch)), "")


def fold_ascii(c: Column) -> Column:
    """NFKD-decompose and drop non-ASCII characters (``'Clínica'`` -> ``'Clinica'``)."""
    single_from, single_to, rules, multi_class = _tables()
    step = F.when(c.rlike(multi_class), _expand_multi(c, rules)).otherwise(c)
    step = F.translate(step, single_from, single_to)
    step = F.regexp_replace(step, "[^\\x00-\\x7F]", "")
    return F.when(c.rlike("[^\\x00-\\x7F]"), step).otherwise(c)
