"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, and every block has a path: its chain of
elements from the root, inline markup left out. Text length and punctuation
are averaged per path, smoothed along the page so that a short paragraph
between long ones keeps up with them, and multiplied. Paths that reach a share
of the page's mean score are content. They show which element holds the
article; of that element every block is kept but link lists, so headings and
one-word paragraphs stay.

Parts that name themselves as something else (menus, adverts, comments and so
on) have paths of their own, whose score counts for little. The name is only a
hint: a part that holds nearly all of the page's text is read like any other.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.shared import prepare, table

#: A tag, comment or declaration. None goes past the next `<` outside quotes, so open ones cost no second look at the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style title textarea noscript iframe noembed noframes xmp".split())
#: Elements inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small span strike strong sub sup time tt u var".split()
)
#: Start tags that end an open element of the kinds listed.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements at which the search for such an open element stops.
FENCES = frozenset("ul ol dl table tbody thead tfoot select div section article main body".split())

#: Elements and names of parts that are not the article.
SURE_TAGS = frozenset("nav footer button select menu template svg canvas object audio video head".split())
OTHER_TAGS = frozenset("aside form dialog".split())
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertisements adsense sponsor sponsored promo promotion promotions banner banners "
    "cookie cookies consent gdpr notice notices notification notifications alert alerts popup modal overlay newsletter subscribe subscription signup login "
    "nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toc sidebar sidebars aside complementary widget widgets related recommended recommendations "
    "share sharing social comment comments disqus replies respond footer contentinfo header masthead topbar toolbar search form copyright skip".split()
)
#: Among them those of readers' remarks, which may be longer than all the rest.
REMARKS = frozenset("comment comments disqus replies respond".split())
#: Words that turn a name into its opposite, as in `no-sidebar`.
TURNS = frozenset("has no with without is free".split())
KEEP_TAGS = frozenset("html body article main".split())
#: Elements that hold a piece of an article, never all of it.
PIECES = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table thead tbody tfoot tr td th caption pre blockquote figure figcaption address hgroup".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、،؛؟—–]")

#: A path is content from this share of the page's mean score.
SHARE = 0.3
#: The article's element holds this share of the content's text.
MOST = 0.8
LINKS = 0.8
#: What a path's score counts for if the part names itself as something else, and
#: the share of the page's text from which on such a name is not believed.
HINT, NEARLY_ALL = 0.005, 0.9


@dataclass
class Block:
    text: str
    links: int
    path: int
    element: int


def _other_part(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element names itself as something else than the article: 0 no, 1 yes, 2 beyond doubt."""
    if tag in KEEP_TAGS or tag in SURE_TAGS:
        return 2 * (tag in SURE_TAGS)
    other = int(tag in OTHER_TAGS or tag == "header" and not in_article)
    for found in NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(found).lower().split():
            words = re.split(r"[-_]+", name)
            if TURNS.isdisjoint(words):
                ends = {words[0], words[-1]}
                other = max(other, 2 * (not ends.isdisjoint(REMARKS)), int(not ends.isdisjoint(OTHER_NAMES)))
    return other


def page_blocks(page: str) -> tuple[list[Block], list[int], list[str], list[int]]:
    """Blocks of text in page order, and each element's parent, tag and hint."""
    blocks: list[Block] = []
    parents, tags, hints, paths = [-1], [""], [0], {}
    # (tag, element, path, inside an article, inside inline markup that names itself as something else)
    stack = [("", 0, 0, False, False)]
    still_open = Counter()
    pieces: list[str] = []
    linked, links = 0, 0

    def end_block() -> None:
        nonlocal links
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, links, stack[-1][2], stack[-1][1]))
            pieces.clear()
        links = 0

    def close(down_to: int) -> None:
        nonlocal linked
        if any(s[0] not in INLINE for s in stack[down_to:]):
            end_block()
        for s in stack[down_to:]:
            still_open[s[0]] -= 1
            linked -= s[0] == "a"
        del stack[down_to:]

    at = 0
    while at < len(page):
        found = TAG.search(page, at)
        end = found.start() if found else len(page)
        if end > at and not stack[-1][4]:
            pieces.append(page[at:end])
            links += (end - at) * (linked > 0)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if still_open[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag in RAW:
            over = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = over.end() if over else len(page)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                pieces.append("\n")
            continue
        if tag not in INLINE:
            ends = CLOSES.get(tag, ())
            for i in range(len(stack) - 1, 0, -1) if ends and any(still_open[x] > 0 for x in ends) else ():
                if stack[i][0] in ends:
                    close(i)
                elif stack[i][0] in FENCES:
                    break
            if still_open["p"] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == "p"))
            end_block()
        _, element, path, in_article, hidden = stack[-1]
        in_article |= tag in ("article", "main")
        hint = _other_part(tag, found[3], in_article)
        if tag not in INLINE:
            parents.append(element)
            tags.append(tag)
            hints.append(hint)
            element, path = len(parents) - 1, paths.setdefault((path, tag, hint), len(paths) + 1)
        stack.append((tag, element, path, in_article, hidden or tag in INLINE and hint > 0))
        still_open[tag] += 1
        linked += tag == "a"
    end_block()
    return blocks, parents, tags, hints


def _smooth(values: np.ndarray) -> np.ndarray:
    """Gaussian mean over the neighbouring blocks."""
    weights = np.array([0.06, 0.24, 0.4, 0.24, 0.06])
    return np.convolve(np.pad(values, 2, mode="edge"), weights, "valid")


def named_parts(blocks: list[Block], parents: list[int], hints: list[int]) -> np.ndarray:
    """For each block, the strongest hint of the parts that it lies in. A name
    around nearly all text is not believed, unless it is beyond doubt."""
    text = [0] * len(parents)
    for b in blocks:
        text[b.element] += len(b.text) - b.links
    for element in range(len(parents) - 1, 0, -1):
        text[parents[element]] += text[element]
    named = [0] * len(parents)
    for element in range(1, len(parents)):
        believed = hints[element] if hints[element] == 2 or text[element] < NEARLY_ALL * text[0] else 0
        named[element] = max(named[parents[element]], believed)
    return np.array([named[b.element] for b in blocks])


def path_scores(blocks: list[Block]) -> np.ndarray:
    """For each block, its path's text length and punctuation, smoothed and fused."""
    path = np.unique([b.path for b in blocks], return_inverse=True)[1]
    count = np.bincount(path)
    size = np.array([len(b.text) - b.links * (b.links >= LINKS * len(b.text)) for b in blocks], float)
    marks = np.array([len(PUNCTUATION.findall(b.text)) for b in blocks], float)
    ratios = [(np.bincount(path, v) / count)[path] for v in (size, marks)]
    fused = _smooth(ratios[0]) * (1 + _smooth(ratios[1]))
    return (np.bincount(path, fused) / count)[path]


def content_paths(blocks: list[Block], named: np.ndarray) -> set[int]:
    """Paths whose score reaches a share of the page's mean; named parts are scored apart, and their scores count for little."""
    score = np.zeros(len(blocks))
    for kind in (False, True):
        at = np.flatnonzero((named > 0) == kind)
        if len(at):
            score[at] = path_scores([blocks[i] for i in at])
    score *= np.array([1, HINT, 0])[named]
    mean = score[named == 0].mean() if not named.all() else 1
    return {blocks[i].path for i in np.flatnonzero((score > 0) & (score >= SHARE * mean))}


def _article(blocks: list[Block], parents: list[int], tags: list[str], chosen: set[int], named: np.ndarray) -> int:
    """The element that holds the article: the innermost one with most of the
    content, or a wider one that adds only headings and more content, or the
    article element around it."""
    content, foreign = [0] * len(parents), [0] * len(parents)
    for b, other in zip(blocks, named):
        if b.path in chosen:
            content[b.element] += len(b.text)
        elif not other and tags[b.element] not in HEADINGS:
            foreign[b.element] += len(b.text)
    total = sum(content)
    for element in range(len(parents) - 1, 0, -1):
        content[parents[element]] += content[element]
        foreign[parents[element]] += foreign[element]
    holder = max(e for e in range(len(parents)) if tags[e] not in PIECES and content[e] >= MOST * total)
    while holder and foreign[parents[holder]] == foreign[holder]:
        holder = parents[holder]
    above = holder
    while above:
        if tags[above] in ("article", "main"):
            holder = above
        above = parents[above]
    return holder


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, one space between them."""
    blocks, parents, tags, hints = page_blocks(page or "")
    if not blocks:
        return ""
    named = named_parts(blocks, parents, hints)
    chosen = content_paths(blocks, named)
    if not chosen:
        return ""
    within = {_article(blocks, parents, tags, chosen, named)}
    for element, parent in enumerate(parents):
        if parent in within:
            within.add(element)
    size, links = Counter(), Counter()
    for b in blocks:
        size[b.path] += len(b.text)
        links[b.path] += b.links
    kept = lambda b, other: b.path in chosen or not other and links[b.path] < LINKS * size[b.path]
    return " ".join(b.text for b, other in zip(blocks, named) if b.element in within and kept(b, other))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(p.as_py()) for p in batch.column(batch.num_columns - 1)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])


def extract_text(df: DataFrame, page: str = "html") -> DataFrame:
    """Replace the column of markup by `text`, the page's main text.

    Null and empty pages and pages without an article have an empty text.
    Markup without any tag is text. A column named `text` is replaced; repeated
    rows are read each on its own, and an empty table gives no rows.
    """
    prepare(df.sparkSession)
    rest = [F.col(f"`{c}`") for c in df.columns if c not in (page, "text")]
    source = df.select(*rest, F.col(page).cast("string").alias("text"))
    return source.mapInArrow(_texts, source.schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
