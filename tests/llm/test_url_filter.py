import re

from orderscope.llm.url_filter import SPAM_RULES, SITE_RULES, _token_counts, judge_urls, site_rule

# Made-up addresses for the test.
URLS = [
    "http://a.example.net/en/1?x#y", "https://WWW.Example.NET/de/", "https://example.net", "http://myexample.com/de/1", "http://example.com/de/1",
    "http://x.org/fr/a", "http://x.org/FR/a", "ftp://org/fr/", "http://b.com/?u=http://example.net/en/", "no scheme example.net/en/", None, "", "://",
    "http://spam-farm.example.org/en/2", "http://spamfarm.example.org/", "http://a.com/best-online-casino/", "http://net:80/en/", "http://ex.com#/net/",
]
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def slow_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = host.lower()
    best = None
    for rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and len(rule) > len(best or ""):
            best = rule
    spam = re.search("spam-farm|online-casino", host + path)
    return host, path, best, RULES[best] if best else "block" if spam else "allow"


def test_verdicts_match_a_plain_reading_of_the_rules(spark):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS[:1])], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df).collect()}
    assert got == {i: slow_verdict(u) for i, u in enumerate(URLS + URLS[:1])}
    assert judge_urls(df.limit(0)).collect() == []
    assert {r.verdict for r in judge_urls(df, ()).collect()} == {"allow"}


def test_a_rule_may_end_inside_a_path_token(spark):
    df = spark.createDataFrame([("http://a.org/blogs/1",), ("http://a.org/x/blog",)], "url string")
    assert [r.rule for r in judge_urls(df, (site_rule("block", "a.org/blog"), *SPAM_RULES)).collect()] == ["a.org/blog", None]


def test_rule_tokens_are_counted_once_per_address(spark):
    df = spark.createDataFrame([("example.net/en/en",), ("x.net/net/de",), ("nets.org/",), (None,)], "target string")
    assert _token_counts(df, SITE_RULES) == {"example": 1, "net": 2, "en": 1, "de": 1, "org": 1}
