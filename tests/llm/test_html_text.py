import time

from orderscope.llm import html_text
from orderscope.llm.html_text import extract_text, main_text

LONG = "It was late, and the road, as far as one could see, was empty; nobody spoke."

# Made-up pages for the test.
PAGE = f"""<!DOCTYPE html><html><head><title>No title here</title><style>p{{}}</style></head><body>
<header class="site-header"><h1>The Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav>
<div class="cookie-banner">We use cookies, many of them, and we say so at length, again and again.</div>
<div id="content"><h2>A &amp; B</h2><p>{LONG}<p>Short.<p>{LONG} <b>Bo</b>ld<script>var x = "<p>no</p>";</script></p>
<div class="ad-slot">Buy now, it is cheap, really cheap, and good, too.</div>
<ul><li>One &lt;tag&gt;<li>Two&nbsp;
 lines</ul></div>
<aside>Other stories, told often.</aside><section id="comments"><p>{LONG}</p></section>
<form><label>Mail</label><input name=a></form><footer>&copy; us</footer></body></html>"""


def test_only_the_article_is_kept():
    assert main_text(PAGE) == f"A & B {LONG} Short. {LONG} Bold One <tag> Two lines"


def test_one_long_paragraph_keeps_its_heading():
    page = f"<body><div class=menu>Home</div><article><h1>T</h1><p><b>{LONG * 5}<br></article><footer>x, y.</footer>"
    assert main_text(page) == f"T {LONG * 5}"


def test_broken_and_empty_markup():
    assert [main_text(x) for x in (None, "", "<p>", "<nav>Menu</nav>", "<!-- open", "<script>never closed")] == [""] * 6
    assert main_text("plain  text, 1 < 2") == "plain text, 1 < 2"
    assert main_text("</div></p><p>a<p>b</i>") == "a b"
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert main_text("<a " * 3000 + "'") .startswith("<a <a")


def test_rows_keep_their_other_columns(spark):
    rows = [(1, "old", PAGE), (1, "old", PAGE), (2, None, None)]
    df = spark.createDataFrame(rows, "page_id long, text string, html string")
    got = sorted(extract_text(df).collect())
    assert [r.page_id for r in got] == [1, 1, 2] and got[0] == got[1] and got[2].text == ""
    assert extract_text(df.limit(0)).collect() == []


def test_names_are_only_hints():
    article = f"<h2>T</h2><p>{LONG * 3}<p>{LONG}"
    want = f"T {LONG * 3} {LONG}"
    form = f'<form id="f"><div class=nav><a href=/>Home</a></div><div>{article}</div><div id=footer>c, d.</div></form>'
    sidebar = f'<div class="page-with-sidebar">{article}</div><div class=sidebar>{LONG}</div>'
    remarks = f"<div>{article}</div><div class=comments><p>{LONG * 40}</div>"
    for page in (form, sidebar, f'<div class="ad-free">{article}</div>', remarks):
        assert main_text(f"<body>{page}") == want


def test_scores_decide(monkeypatch):
    before = main_text(PAGE)
    monkeypatch.setattr(html_text, "content_paths", lambda blocks, named: {b.path for b in blocks})
    assert main_text(PAGE) != before


def test_open_tags_take_linear_time():
    start = time.process_time()
    for tag in ("<a ", "<b>x", "<div>", "<li>x", "<i>x<p>", "<!x", '<a "'):
        main_text(tag * 20_000 + "'>")
    assert time.process_time() - start < 7
