"""Language-model scores of documents by prediction by partial matching.

The model codes a text byte by byte: its words in lower case, single spaces
between them, and one end mark. The longest context is the document's own past:
where its last seven bytes have occurred before, the byte that followed is
expected again, the more so the longer this has held true. What escapes from
there is coded by a trie of byte contexts counted over the whole training part
of the corpus.

All counting is distributed, and every gram counts however rare it is. Tasks
hold the probabilities of grams above a fixed share of all grams, at most
`1 / GRAM_SHARE` of them however large the corpus is. Bytes after other contexts
are sent to the shard of the full trie that has all grams whose context ends in
the same three bytes. Grams of up to three bytes are few in any text, so each
shard has them all. Word counts, used for the unigram baseline, are split the
same way: words above a fixed share of all words are held by the tasks, and the
rarer ones are joined to the full table of counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.byte_trie import DISCOUNT, ByteTrie, HeldGrams, grams, shares, suffix
from orderscope.llm.shared import prepare, stored, table

#: Context bytes of the trie, and of the document's own past.
ORDER, RECENT = 5, 7
GRAM_SHARE, WORD_SHARE = 2.0**-22, 2.0**-21
#: Context bytes that choose a shard of the trie, and the distinct grams that a shard has on average, at most.
SHARD_BYTES, SHARD_GRAMS, LEAST_SHARDS = 3, 1 << 20, 16
#: Bytes of text looked at together; longer texts go in pieces.
PIECE, COUNTED = 1 << 20, 1 << 23
#: Trust in the document's own past after r right guesses in a row: (r + 0.3) / (r + 3).
TRUST = (0.3, 3.0)
FOLDS, HELD_FOLD = 5, 1

END = b"\n"
START = END * RECENT


def words_of(text: str | None) -> list[bytes]:
    return text.encode().lower().split() if text else []


def pieces(text: bytes, size: int = PIECE) -> Iterator[bytes]:
    """The text in pieces, each after the seven bytes that come before it."""
    text = START + text
    for at in range(0, len(text) - RECENT, size):
        yield text[at : at + RECENT + size]


def _grams(parts: list[bytes]) -> np.ndarray:
    """Grams that end in the parts' own bytes, not in the seven that lead in."""
    keys = grams(np.frombuffer(b"".join(parts), np.uint8))
    ends = np.cumsum([len(p) for p in parts])
    own = np.ones(len(keys) + RECENT, bool)
    own[(np.r_[0, ends[:-1]][:, None] + np.arange(RECENT)).ravel()] = False
    return keys[own[RECENT:]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts: of grams in rows without a word, else of words; the empty word is the end of a text."""

    def flush() -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(suffix(_grams(parts), ORDER + 1), return_counts=True)
        none = pa.nulls(len(keys), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), none, pa.array(counts)], names=["gram", "word", "n"])
        zeros = pa.array(np.zeros(len(words), np.int64))
        yield pa.RecordBatch.from_arrays([zeros, pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], names=["gram", "word", "n"])

    words, parts, held = Counter(), [], 0
    for batch in batches:
        for value in batch.column(0):
            found = words_of(value.as_py())
            words.update(found)
            words[b""] += 1
            for piece in pieces(b" ".join(found) + END):
                parts.append(piece)
                held += len(piece)
                if held >= COUNTED:
                    yield from flush()
                    words, parts, held = Counter(), [], 0
    if parts:
        yield from flush()


class EarlierPieces:
    """What a long text's next piece is to know of those before it: the byte that
    last followed each seven bytes, kept with them in one integer, and the right
    guesses in a row so far."""

    def __init__(self, run: int = 0):
        self.known, self.run = np.zeros(0, np.uint64), run

    def add(self, piece: bytes) -> None:
        keys = np.concatenate([self.known, grams(np.frombuffer(piece, np.uint8))])[::-1]
        self.known = keys[np.unique(keys >> np.uint64(8), return_index=True)[1]]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the grams have a known context, and the bytes that followed."""
        context = keys >> np.uint64(8)
        at = np.minimum(np.searchsorted(self.known, context << np.uint64(8)), max(0, len(self.known) - 1))
        found = np.flatnonzero(self.known[at] >> np.uint64(8) == context) if len(self.known) else np.zeros(0, int)
        return found, self.known[at[found]] & np.uint64(255) if len(found) else np.zeros(0, np.uint64)


class RecentPast:
    """Guesses from the last place in the same text with the same seven bytes before
    it. The first part may go on with a text whose `earlier` pieces are known."""

    def __init__(self, keys: np.ndarray, part: np.ndarray, earlier: EarlierPieces | None = None):
        context = keys >> np.uint64(8)
        spread = context * np.uint64(0x9E3779B97F4A7C15) ^ part.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        # Sorted by hash and then by place, in one plain sort of integers.
        bits = np.uint64(max(1, len(keys).bit_length()))
        order = np.sort((spread >> bits << bits) | np.arange(len(keys), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))
        order = order.view(np.int64)
        now, before = order[1:], order[:-1]
        same = (context[now] == context[before]) & (part[now] == part[before])
        last = np.full(len(keys), -1)
        last[now[same]] = before[same]
        guess = np.where(last >= 0, keys[last] & np.uint64(255), np.uint64(0)) if len(keys) else keys
        guessed = last >= 0
        if earlier and len(earlier.known):
            open_ = np.flatnonzero((part == 0) & ~guessed)
            found, byte = earlier.find(keys[open_])
            guess[open_[found]], guessed[open_[found]] = byte, True
        self.at = np.flatnonzero(guessed)
        self.guess = guess[self.at]
        self.right = self.guess == keys[self.at] & np.uint64(255)
        hit = np.zeros(len(keys), bool)
        hit[self.at[self.right]] = True
        place = np.arange(len(keys))
        missed = np.maximum.accumulate(np.where(hit, -1, place)) if len(keys) else place
        before = earlier.run if earlier else 0
        run = place - missed + before * (missed < 0)
        self.run = np.r_[before, run[:-1]][self.at]
        self.run_after = int(run[-1]) if len(keys) else before


#: A byte to be coded: its gram, above it the byte that the past expects and whether it expects any; right guesses before; row of its text.
CODED = np.dtype([("gram", "<u8"), ("run", "<u4"), ("row", "<i8")])
GUESS, GUESSED = np.uint64(8 * (ORDER + 1)), np.uint64(1 << 8 * (ORDER + 2))


def to_code(parts: list[bytes], rows: np.ndarray, earlier: EarlierPieces | None = None) -> np.ndarray:
    """The parts' bytes, as CODED."""
    keys = _grams(parts)
    part = np.repeat(np.arange(len(parts)), [len(p) - RECENT for p in parts])
    past = RecentPast(keys, part, earlier)
    if earlier:
        earlier.run = past.run_after
    coded = np.zeros(len(keys), CODED)
    coded["gram"], coded["row"] = suffix(keys, ORDER + 1), rows[part]
    coded["gram"][past.at] |= (past.guess << GUESS) | GUESSED
    coded["run"][past.at] = past.run
    return coded


def byte_scores(trie: ByteTrie | HeldGrams, coded: np.ndarray) -> np.ndarray:
    """Natural logarithm of each byte's probability; not a number where held grams do not tell it."""
    gram = suffix(coded["gram"], ORDER + 1)
    score = trie.log_probability(gram)
    at = np.flatnonzero(coded["gram"] & GUESSED)
    guess, run = (coded["gram"][at] >> GUESS) & np.uint64(255), coded["run"][at].astype(float)
    guessed = (gram[at] & ~np.uint64(255)) | guess
    usual = np.exp(trie.log_probability(guessed))
    trust = np.maximum((run + TRUST[0]) / (run + TRUST[1]), usual)
    missed = score[at] + np.log1p(-trust) - np.log(np.maximum(1 - usual, 1e-12))
    score[at] = np.where(guessed == gram[at], np.log(trust), missed)
    return score


def log_scores(
    trie: ByteTrie | HeldGrams, parts: list[bytes], rows: np.ndarray | None = None,
    rest: Callable[[np.ndarray], None] | None = None, earlier: EarlierPieces | None = None,
) -> np.ndarray:
    """Decimal logarithm of each part's probability. Bytes that held grams do not
    tell are left out and given to `rest`, with the parts' `rows`."""
    coded = to_code(parts, np.zeros(len(parts), np.int64) if rows is None else rows, earlier)
    part = np.repeat(np.arange(len(parts)), [len(p) - RECENT for p in parts])
    score = byte_scores(trie, coded)
    if rest:
        open_ = np.isnan(score)
        rest(coded[open_])
        score[open_] = 0
    return np.bincount(part, score, len(parts)) / np.log(10)


def _shard(context, shards: int):
    """Shard of a context's last bytes, the same for columns and arrays."""
    return context * 0x9E3779B1 % 0x7FFFFFFF % shards


def _packed(coded: np.ndarray) -> bytes:
    """Byte by byte of the records, which packs well."""
    return zlib.compress(coded.view(np.uint8).reshape(-1, CODED.itemsize).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(CODED.itemsize, -1)
    return np.ascontiguousarray(columns.T).view(CODED).ravel()


SCORED = "row long, word binary, n long, n_tokens long, n_known long, base_score double, score double, shard int, coded binary"


def _score(held_grams, common, shards: int):
    """A row for each piece of a text, the first with what the task knows of its words,
    one for each rarer word, and for each shard one with the bytes that it is to code."""

    def flush(rest: pa.Array, parts: list[bytes], facts: list[tuple], rare: list[tuple], earlier: EarlierPieces) -> pa.RecordBatch:
        # A piece's own row has a word that no text can hold, so that it meets no count.
        rows = [(f[0], b" %d" % f[0], 0, *f[1:-1]) for f in facts] + [(*r, 0, 0, 0.0) for r in rare]
        open_ = []
        scores = log_scores(held_grams.value, parts, np.array([f[0] for f in facts], np.int64), open_.append, earlier)
        shard = _shard((open_[0]["gram"] >> np.uint64(8) & np.uint64((1 << 8 * SHARD_BYTES) - 1)).view(np.int64), shards)
        order = np.argsort(shard, kind="stable")
        used, first = np.unique(shard[order], return_index=True)
        sent = [(None, None, 0, 0, 0, 0.0, 0.0, s, _packed(c)) for s, c in zip(used.tolist(), np.split(open_[0][order], first[1:]))]
        rows = [(*r, score, None, None) for r, score in zip(rows, [*scores.tolist(), *repeat(0.0, len(rare))])] + sent
        fields = [f.split() for f in SCORED.split(", ")]
        kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
        made = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows), fields)]
        at = pa.array([f[-1] for f in facts] + [None] * (len(rare) + len(sent)), pa.int64())
        return pa.RecordBatch.from_arrays([*made, rest.take(at)], names=[*(name for name, _ in fields), "rest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, costs = common.value
        costs, earlier = np.append(costs, 0.0), EarlierPieces()
        for batch in batches:
            rest, parts, facts, rare, held = batch.column(2), [], [], [], 0
            for place, (key, value) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                words = words_of(value.as_py())
                tokens = [*words, b""]
                at = np.fromiter(map(numbers.get, tokens, repeat(-1)), np.int64, len(tokens))
                unknown = np.flatnonzero(at < 0).tolist()
                rare += [(key, word, n) for word, n in Counter(tokens[i] for i in unknown).items()]
                fact = (key, len(tokens), len(tokens) - len(unknown), float(costs[at].sum()), place)
                whole = b" ".join(words) + END
                for number, piece in enumerate(pieces(whole), 1):
                    parts.append(piece)
                    facts.append(fact)
                    fact = (key, 0, 0, 0.0, None)
                    held += len(piece)
                    if held >= PIECE:
                        yield flush(rest, parts, facts, rare, earlier)
                        more = number * PIECE < len(whole)
                        if len(parts) > 1 or not more:  # what was known belongs to another text
                            earlier = EarlierPieces(earlier.run * more)
                        if more:
                            earlier.add(piece)
                        parts, facts, rare, held = [], [], [], 0
            if parts:
                yield flush(rest, parts, facts, rare, earlier)
                earlier = EarlierPieces()

    return run


def _frequent(counts: DataFrame, total: int) -> HeldGrams:
    """The longest grams above the fixed share."""
    least, context = total * GRAM_SHARE, F.shiftright("gram", 8)
    totals = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.max("n").alias("most")).filter(F.col("most") >= least)
    found = (
        counts.filter(F.col("n") >= least).join(totals, context == F.col("context"))
        .select("gram", ((F.col("n") - DISCOUNT) / F.col("total")).alias("share")).toArrow()
    )
    return HeldGrams(found["gram"].to_numpy().view(np.uint64), found["share"].to_numpy())


def _short(counts: DataFrame) -> ByteTrie:
    """The trie of all grams of up to three bytes."""
    found = counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * SHARD_BYTES) - 1).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    return ByteTrie(shares(found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy(), range(1, SHARD_BYTES + 1)))


def _look_up(short):
    """Scores from one shard, whose counts come before the bytes that it is to code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, trie = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], None
        for batch in batches:
            known = batch.filter(batch.column(1).is_valid())
            keys.append(known.column(0).to_numpy())
            counts.append(known.column(1).to_numpy())
            for packed in batch.column(2).drop_null():
                if trie is None:
                    longer = shares(np.concatenate(keys).view(np.uint64), np.concatenate(counts), range(SHARD_BYTES + 1, ORDER + 2))
                    trie = ByteTrie(longer, short.value)
                coded = _unpacked(packed.as_py())
                first = np.flatnonzero(np.r_[True, np.diff(coded["row"]) != 0])
                score = np.add.reduceat(byte_scores(trie, coded), first) / np.log(10)
                yield pa.RecordBatch.from_arrays([pa.array(coded["row"][first]), pa.array(score)], names=["row", "score"])

    return run


def score_texts(df: DataFrame, training: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every row of `df` with a model of the texts of `training`, and keep
    the columns named in `keep`, all if it is not given.

    Adds n_tokens, n_known, train_tokens, base_score and score, replacing
    columns of these names. Tokens are the words, A-Z lower-cased, and one end
    per text; `n_known` of them occur in `training`, which has `train_tokens` in
    all. `base_score` is the text's decimal log probability under smoothed
    token frequencies, `score` that under the byte model. Null and empty texts
    are a lone end. Repeated rows are scored each on its own. Without training
    texts, all bytes are equally likely.
    """
    spark = df.sparkSession
    prepare(spark)
    partial = training.select(F.col(text).cast("string").alias("text")).mapInArrow(_count, "gram long, word binary, n long")
    counts = stored(partial.groupBy("gram", "word").agg(F.sum("n").alias("n")), "text-model-counts")
    words = counts.filter("word is not null").select("word", F.col("n").alias("count"))
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    by_gram = counts.filter("word is null").select("gram", "n")
    all_grams, distinct_grams = by_gram.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = max(LEAST_SHARDS, -(-distinct_grams // SHARD_GRAMS))
    frequent, short = spark.sparkContext.broadcast(_frequent(by_gram, all_grams)), spark.sparkContext.broadcast(_short(by_gram))

    cost = lambda count: F.log10((count + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    often = words.filter(F.col("count") >= total * WORD_SHARE).select("word", cost(F.col("count")).alias("cost")).toArrow()
    common = spark.sparkContext.broadcast(({w: i for i, w in enumerate(often["word"].to_pylist())}, often["cost"].to_numpy()))

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rest = F.struct(F.lit(0).alias("__"), *(F.col(f"`{c}`") for c in (df.columns if keep is None else keep) if c not in added))
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(text).cast("string").alias("text"), rest.alias("rest"))
    scored = stored(rows.mapInArrow(_score(frequent, common, shards), f"{SCORED}, rest {rows.schema['rest'].dataType.simpleString()}"), "text-model-scored")

    context = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHARD_BYTES) - 1)
    known = by_gram.select(_shard(context, shards).cast("int").alias("shard"), "gram", "n", F.lit(None).cast("binary").alias("coded"))
    to_look_up = known.unionByName(scored.filter("coded is not null").select("shard", "coded"), allowMissingColumns=True)
    looked_up = (
        to_look_up.repartitionById(shards, "shard").sortWithinPartitions(F.col("n").isNull()).select("gram", "n", "coded")
        .mapInArrow(_look_up(short), "row long, score double")
    )
    count = F.coalesce("count", F.lit(0))
    sums = (
        scored.filter("coded is null").join(words.withColumnRenamed("word", "same"), F.col("word") == F.col("same"), "left")
        .select(
            "row", "rest", "n_tokens", (F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
            (F.col("base_score") + F.col("n") * cost(count)).alias("base_score"), "score",
        )
        .unionByName(looked_up, allowMissingColumns=True).groupBy("row")
        .agg(
            F.first("rest", ignorenulls=True).alias("rest"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"),
        )
    )
    return sums.select("rest.*", *added).drop("__")


def held_out(key: Column) -> Column:
    """Whether a row is in the fold that the model does not learn from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % FOLDS == HELD_FOLD


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; one fold is held out of the model."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.filter(~held_out(F.col("doc_id"))), keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
