"""Benchmark decontamination by Wu-Manber search over words.

Test items are cut into windows of ten words. Windows of one length share a
table of shifts: for each block of two neighbouring words, how far the search
may move on when it meets that block at the end of its current position.
Blocks that no window holds allow the longest jump, so most words of a
document are never looked at. A shift of zero leads to the bucket of windows
that end in the block, and those are compared word by word.

Windows are held in memory by every task. A benchmark beyond `PART_WORDS` words
is therefore split into parts. The documents pass through one search per part
and are stored in between, so that no task holds more than one part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.shared import prepare, stored, table

WINDOW = 10
BLOCK = 2
#: About 300 bytes of memory a word.
PART_WORDS = 500_000

#: Bytes that end a word: ASCII but for digits and letters.
_BREAKS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
_TO_SPACE = bytes(32 if b in _BREAKS else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text after lower-casing A-Z; null has none."""
    return text.encode().lower().translate(_TO_SPACE).split() if text else []


class WindowSearch:
    """Wu-Manber tables for word windows of one length."""

    def __init__(self, windows: dict[tuple[bytes, ...], frozenset[str]]):
        self.length = len(next(iter(windows)))
        self.block = min(BLOCK, self.length)
        self.far = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], frozenset[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, self.length + 1):
                part = window[end - self.block : end]
                self.shift[part] = min(self.shift.get(part, self.far), self.length - end)
            self.buckets[window[-self.block :]][window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, frozenset[str]]]:
        """Start of each occurrence, with the items that hold the window."""
        length, block, far, shift = self.length, self.block, self.far, self.shift.get
        end, total = length, len(words)
        while end <= total:
            tail = tuple(words[end - block : end])
            jump = shift(tail, far)
            if jump:
                end += jump
                continue
            items = self.buckets[tail].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def build_searches(items: list[tuple[object, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """One search per window length; items shorter than a window are one window."""
    by_length: dict[int, dict[tuple[bytes, ...], frozenset[str]]] = defaultdict(dict)
    for item, text in items:
        words = words_of(text)
        own = frozenset([str(item)])
        if words:
            size = min(window, len(words))
            for start in range(len(words) - size + 1):
                held = by_length[size].setdefault(tuple(words[start : start + size]), own)
                if not own <= held:
                    by_length[size][tuple(words[start : start + size])] = held | own
    return [WindowSearch(w) for _, w in sorted(by_length.items())]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _search(searches, text: str, schema: pa.Schema):
    """Batch function that adds the occurrences of one part of the benchmark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = searches.value
        for batch in batches:
            counts, spans, items = [], [], []
            at = {name: i for i, name in enumerate(batch.schema.names)}
            for value, old_spans, old_items in zip(batch.column(at[text]), batch.column(at["hit_spans"]), batch.column(at["hit_items"])):
                words = words_of(value.as_py())
                found = [(s["start"], s["end"]) for s in old_spans.as_py()]
                who = set(old_items.as_py())
                for search in tables:
                    for start, names in search.find(words):
                        who |= names
                        if found and found[-1][0] <= start <= found[-1][1]:
                            found[-1] = (found[-1][0], max(found[-1][1], start + search.length))
                        else:
                            found.append((start, start + search.length))
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in _merged(found)])
                items.append(sorted(who))
            new = {"n_words": counts, "hit_spans": spans, "hit_items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(at[f.name]) for f in schema], schema=schema
            )

    return run


def find_benchmark(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", part_words: int = PART_WORDS) -> DataFrame:
    """Add `n_words`, `hit_spans` (word ranges covered by test windows) and
    `hit_items` (ids of the items they come from, as sorted strings).

    Null and empty texts have no words and no hits, and such items are never
    found. Repeated items count once per id; items without an id are one item
    named `None`. An empty benchmark leaves all
    documents clean. Columns with the names of the new ones are replaced.
    """
    spark = df.sparkSession
    prepare(spark)
    from pyspark.sql.pandas.types import to_arrow_schema

    letters = benchmark.select(F.coalesce(F.sum(F.length(item_text)), F.lit(0))).first()[0]
    parts = letters // (2 * part_words) + 1
    out = df.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "hit_spans": F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"),
            "hit_items": F.expr("cast(array() as array<string>)"),
        }
    )
    for part in range(parts):
        chosen = benchmark.filter(F.pmod(F.xxhash64(item_text), F.lit(parts)) == part).select(item, item_text)
        searches = build_searches([tuple(r) for r in chosen.collect()])
        if part:
            out = stored(out, "benchmark-part")
        schema = to_arrow_schema(out.schema)
        out = out.mapInArrow(_search(spark.sparkContext.broadcast(searches), text, schema), out.schema)
    return out


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark."""
    found = find_benchmark(table(spark, source_dir, "documents").select("doc_id", "text"), table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"),
    )
