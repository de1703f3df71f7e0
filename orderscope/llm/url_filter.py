"""URL filtering with an index of rules by their rarest literal token.

A rule is a regular expression plus the literal tokens that every URL it
matches must hold. Each rule is filed under the one of its tokens that is
rarest in the URLs at hand. A URL looks up only the rules filed under its own
tokens, and only those run their expression, so the cost of a URL does not
grow with the number of rules. The index is a constant inside the plan: no
row is shuffled and no Python runs.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.shared import ascii_lower, table

TOKEN_BREAK = "[^0-9A-Za-z]+"


@dataclass(frozen=True)
class UrlRule:
    """`pattern` is searched in host + path. `name` is reported when `site` is
    true; pattern rules only set the verdict and yield to any site rule."""

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    site: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and every path that starts like the rule's."""
    host, slash, rest = site.partition("/")
    tokens = re.split(TOKEN_BREAK, host + slash + rest)
    if rest and re.match("[0-9A-Za-z]", rest[-1]):
        tokens.pop()  # the last path token may go on in the URL
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(site)}", tuple(t for t in tokens if t), True)


def phrase_rule(verdict: str, phrase: str) -> UrlRule:
    """A rule for hyphenated words that stand in a host label or path segment."""
    words = tuple(phrase.split("-"))
    return UrlRule(phrase, verdict, rf"(?:^|[^0-9A-Za-z]){'[-_.]'.join(words)}(?:$|[^0-9A-Za-z])", words)


SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)

#: Phrases that mark link farms, pill shops, gambling and adult sites.
SPAM_RULES = tuple(
    phrase_rule("block", p)
    for p in ("cheap-pills", "spam-farm", "link-farm", "online-casino", "free-porn", "adult-video", "payday-loan", "replica-watches")
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _token_counts(targets: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, int]:
    """How often the rules' own tokens occur in the URLs: a row per such token at most."""
    wanted = " ".join(sorted({t for r in rules for t in r.literals}))
    known = targets.sparkSession.range(1).select(F.explode(F.split(F.lit(wanted), " ")).alias("token"))
    words = targets.select(F.explode(F.array_distinct(F.split("target", TOKEN_BREAK))).alias("token"))
    # As small as the list of rules that the caller holds.
    return {r["token"]: r["count"] for r in words.join(F.broadcast(known), "token").groupBy("token").count().collect()}


def _index(rules: tuple[UrlRule, ...], counts: dict[str, int]) -> tuple[Column, int]:
    """Buckets of rules by the code of their rarest token, as a constant array."""
    size = 1 << max(4, (2 * len(rules)).bit_length())
    buckets: list[list[dict]] = [[] for _ in range(size)]
    for rank, rule in enumerate(rules):
        token = min(rule.literals, key=lambda t: (counts.get(t, 0), t))
        buckets[_code(token) % size].append(
            {"token": token, "pattern": rule.pattern, "site": int(rule.site), "length": len(rule.name), "rank": rank, "name": rule.name, "verdict": rule.verdict}
        )
    kind = "array<array<struct<token:string,pattern:string,site:int,length:int,rank:int,name:string,verdict:string>>>"
    return F.from_json(F.lit(json.dumps(buckets)), kind), size


def _code(token: str) -> int:
    return zlib.crc32(token.encode())


def judge_urls(df: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + SPAM_RULES, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row.

    The longest fitting site rule decides and is named in `rule`. Without one,
    `rule` is null and the longest fitting pattern rule decides, else `default`.
    Of rules of one length, the one given later wins. Null URLs and URLs without
    `://` have an empty host and path and get `default`. Every rule needs a
    literal token. Columns named host, path, rule or verdict are replaced;
    repeated rows are judged each on its own.
    """
    if any(not r.literals for r in rules):
        raise ValueError("every rule needs at least one literal token")
    host, path = url_parts(F.col(url))
    if not rules:
        return df.withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    counts = _token_counts(df.select(F.concat(host, path).alias("target")), rules)
    index, size = _index(rules, counts)
    target = F.concat(host, path)
    found = F.flatten(
        F.transform(
            F.array_distinct(F.split(target, TOKEN_BREAK)),
            lambda t: F.filter(F.element_at(index, (F.crc32(t) % size + 1).cast("int")), lambda r: r["token"] == t),
        )
    )
    fits = F.filter(found, lambda r: F.regexp_like(target, r["pattern"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["site"], r["length"], r["rank"], r["name"], r["verdict"])))
    return df.withColumns({"host": host, "path": path, "__best": best}).withColumns(
        {
            "rule": F.when(F.col("__best.site") == 1, F.col("__best.name")),
            "verdict": F.coalesce(F.col("__best.verdict"), F.lit(default)),
        }
    ).drop("__best")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, source_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
