"""Which calls a cache with a time limit would have answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.session import stored


def _next_moments(moments: DataFrame, span: int) -> DataFrame:
    """(key, at, next): the first moment of the same key more than ``span`` later.

    It lies in the time slot after that of ``at``, or it is the first one of a later
    slot. Only the moments of one key and slot meet in a task."""
    slots = moments.groupBy("key", "slot").agg(F.min("at").alias("first"))
    order = Window.partitionBy("key").orderBy("slot")
    coming = [F.lead(F.struct("slot", "first"), n).over(order) for n in (1, 2)]
    far = slots.select("key", "slot", F.when(coming[0]["slot"] > F.col("slot") + 1, coming[0]["first"]).otherwise(coming[1]["first"]).alias("far"))
    ends = moments.select("key", (F.col("slot") + 1).alias("slot"), (F.col("at") + span).alias("value"), "at")
    both = ends.unionByName(moments.select("key", "slot", F.col("at").alias("value"), F.lit(None).cast("long").alias("at")))
    after = Window.partitionBy("key", "slot").orderBy("value", F.col("at").isNotNull()).rowsBetween(1, Window.unboundedFollowing)
    near = both.withColumn("near", F.min(F.when(F.col("at").isNull(), F.col("value"))).over(after)).where("at is not null")
    return (
        near.withColumn("slot", F.col("slot") - 1).join(far, ["key", "slot"])
        .select("key", "at", F.coalesce("near", "far").alias("next")).where("next is not null")
    )


def first_calls(moments: DataFrame, span: int) -> DataFrame:
    """The moments (key, at) at which a call is made anew, if each answers its key for ``span``.

    They are reached from a key's first moment by links to the first moment that a
    call no longer answers. Links of doubled length are made until none is left,
    then followed from the longest to the shortest, so that a key of any size takes
    a number of joins that grows with the logarithm of its calls.
    """
    links = [stored(_next_moments(moments, span), "next_calls")]
    while not links[-1].isEmpty():
        onward = links[-1].select("key", F.col("at").alias("next"), F.col("next").alias("beyond"))
        links.append(stored(links[-1].join(onward, ["key", "next"]).select("key", "at", F.col("beyond").alias("next")), "next_calls"))
    reached = moments.groupBy("key").agg(F.min("at").alias("at"))
    for link in reversed(links[:-1]):
        reached = stored(reached.union(reached.join(link, ["key", "at"]).select("key", F.col("next").alias("at"))), "first_calls")
    return reached


def reuse_reranks(reranks: DataFrame, query_text: DataFrame, ttl_s: int = 600) -> DataFrame:
    """For each rerank row, the fresh call it may reuse: the earliest non-reused
    row with the same (query, pool, top_n) at most ``ttl_s`` seconds earlier.

    A fresh call answers its key for ``ttl_s`` seconds, and the first row after that
    is fresh again. Of rows at the same moment the smallest response id is first.
    """
    span = ttl_s * 1_000_000
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("created_at"))
    rows = stored(
        reranks.join(query_text, "request_id")
        .select("response_id", F.sha2(F.to_json(F.struct("query_text", "pool_ids", "top_n")), 256).alias("key"), since.alias("at"))
        .withColumn("slot", F.floor(F.col("at") / span)), "reranks",
    )
    moments = rows.groupBy("key", "at", "slot").agg(F.min("response_id").alias("first_id"))
    fresh = first_calls(moments.drop("first_id"), span).join(moments, ["key", "at"])
    answering = fresh.select("key", F.col("at").alias("made"), "first_id", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    answered = (F.col("at") >= F.col("made")) & (F.col("at") <= F.col("made") + span)
    return rows.join(answering, ["key", "slot"]).where(answered).select(
        "response_id", F.when(F.col("response_id") != F.col("first_id"), F.col("first_id")).alias("reused_from")
    )
