"""Mixing sources to target weights with hash thresholds instead of sorting.

Every source gets a number of words to contribute. Documents are ordered by a
hash of their id, and a source takes those below a threshold. The threshold is
found from histograms: words are summed by source and leading hash bits, the
bucket in which the budget runs out is the only one looked into further, and
so on down to single hash values. What no document fits into any more goes to
the smallest one left, if that comes nearer to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.shared import stored, table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
WORD = "[^\\x20\\x09-\\x0D]+"

#: Hash bits looked at per histogram, and histograms per threshold.
LEVEL_BITS, LEVELS = 14, 4
HASH_BITS = LEVEL_BITS * LEVELS
#: Thresholds per source. Each further one fills what the last left open with
#: documents that are small enough for the gap.
ROUNDS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Words each source should give (source, source_size, target).

    Sources in code point order, null last, get the weights in turn and share
    the sum of all sizes. No source gives more than `most` times its own size;
    what exceeds that is shared by the others by weight. Equivalently there is
    one level L with target = min(most * size, weight * L): sources are capped
    in the order of most * size / weight, and L is what remains for the rest (the
    level falls from there on, hence the maximum).
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    listed = F.array(*(F.lit(float(w)) for w in weights))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(listed, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("reached", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("reached"), F.col("cap"))).alias("target"))
    )


def _of(column: str) -> Column:
    """Join condition between a document's source and a per-source table's `of`."""
    return F.col("source").eqNullSafe(F.col(column))


def _picked() -> Column:
    """Whether a document lies below one of its source's thresholds that holds for its size."""
    return F.exists("rounds", lambda r: (F.col("size") <= r["fits"]) & (F.col("spot") < r["below"]))


def _next_threshold(sizes: DataFrame, plan: DataFrame, last: bool) -> DataFrame:
    """Append to each source's `rounds` the threshold that spends what is open of its budget."""
    candidates = (
        sizes.join(plan.select(F.col("source").alias("of"), "rounds", "open"), _of("of"))
        .filter((F.col("size") > 0) & (F.col("size") <= F.col("open")) & ~_picked())
        .select("source", "size", "spot")
    )
    edge = plan.select(F.col("source").alias("of"), F.col("open").alias("budget"), F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        rest = HASH_BITS - level * LEVEL_BITS
        running = Window.partitionBy("source").orderBy("bucket")
        edge = (
            candidates.join(edge, _of("of") & (F.shiftright("spot", rest + LEVEL_BITS) == F.col("prefix")))
            .groupBy("source", F.shiftright("spot", rest).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
            .withColumn("left", F.col("budget") - F.sum("words").over(running) + F.col("words"))
            .filter(F.col("left") < F.col("words"))
            .groupBy(F.col("source").alias("of"))
            .agg(F.min_by(F.struct("bucket", "left", "words"), "bucket").alias("e"))
            .select("of", F.col("e.left").alias("budget"), F.col("e.bucket").alias("prefix"), F.col("e.words").alias("words"))
        )
    # The edge is a single hash value now. In the end it is taken if that comes nearer to the target.
    step = F.when(F.col("budget") * 2 >= F.col("words"), 1).otherwise(0) if last else F.lit(0)
    threshold = F.struct(F.floor("open").alias("fits"), F.coalesce(F.col("prefix") + step, F.lit(1 << HASH_BITS)).cast("long").alias("below"))
    found = plan.join(edge, _of("of"), "left").select(
        "source", "source_size", "target", "copies", "extra", F.concat("rounds", F.array(threshold)).alias("rounds")
    )
    found = stored(found, "mix-thresholds")
    spent = (
        sizes.join(found.select(F.col("source").alias("of"), "rounds"), _of("of"))
        .filter(_picked()).groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("spent"))
    )
    return found.join(spent, _of("of"), "left").withColumn("open", F.greatest(F.col("extra") - F.coalesce("spent", F.lit(0)), F.lit(0.0))).drop("of", "spent")


def _last_document(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to each source the smallest document above what is open of its budget,
    if the source comes nearer to its target with it: `one`, its size and hash."""
    above = sizes.join(plan.select(F.col("source").alias("of"), "rounds", "open"), _of("of")).filter((F.col("size") > F.col("open")) & ~_picked())
    one = above.groupBy("of").agg(F.min(F.struct("size", "spot")).alias("one"))
    # Rows that share a key are taken together.
    words = sizes.join(one, _of("of") & (F.struct("size", "spot") == F.col("one"))).groupBy("of", "one").agg(F.sum("size").alias("words"))
    return plan.join(words, _of("of"), "left").withColumn("one", F.when(F.col("words") < 2 * F.col("open"), F.col("one"))).drop("of", "words")


def mix_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source: its target, the whole copies every document gives, the
    thresholds for one copy more and the document that may top them up. `sizes` has source, size and spot."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = (
        source_targets(sizes, weights, most)
        .withColumn("copies", copies.cast("long"))
        .withColumn("extra", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
        .withColumn("open", F.col("extra"))
        .withColumn("rounds", F.expr("cast(array() as array<struct<fits:bigint,below:bigint>>)"))
    )
    plan = stored(plan, "mix-targets")
    for n in range(ROUNDS):
        plan = stored(_next_threshold(sizes, plan, n == ROUNDS - 1), "mix-plan")
    return stored(_last_document(sizes, plan), "mix-plan")


def _measures(source: str, text: str, key: str) -> list[Column]:
    return [
        F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - HASH_BITS).alias("spot"),
    ]


def _copies() -> Column:
    last = F.coalesce(F.struct("size", "spot") == F.col("one"), F.lit(False))
    return (F.col("copies") + F.when(_picked() | last, 1).otherwise(0)) * (F.col("size") > 0).cast("long")


def mix_documents(
    df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS,
) -> DataFrame:
    """How many words a mix takes of each document: key, size, source_size, target, taken.

    `taken` is a whole multiple of the document's size, `most` times at most.
    Null texts and texts without words have size 0 and give nothing. Null is a
    source of its own. Rows that share a key share its hash and are taken or
    left together. An empty table gives no rows. The choice depends on the keys
    and the sizes alone, so reruns agree. Other columns are not read.
    """
    sizes = stored(df.select(F.col(key).alias("key"), *_measures(source, text, key)), "mix-sizes")
    plan = mix_plan(sizes, weights, most).withColumnRenamed("source", "of")
    return sizes.join(plan, _of("of")).select(F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def repeat_documents(
    df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS,
) -> DataFrame:
    """The mix itself: each row of `df` as many times as the mix takes it, by the
    rules of `mix_documents`. Only the thresholds, a row per source, are joined
    to the documents; their texts are not shuffled."""
    measured = df.select(F.struct("*").alias("row"), *_measures(source, text, key))
    plan = mix_plan(stored(measured.drop("row"), "mix-sizes"), weights, most).withColumnRenamed("source", "of")
    return (
        measured.join(plan, _of("of"))
        .select("row", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("row.*")
    )


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents, by the default weights."""
    return mix_documents(table(spark, source_dir, "documents"))
