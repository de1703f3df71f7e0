"""Hard negatives for contrastive training by slot-decomposed selection.

A hard negative of an anchor and one of its positives scores nearly as high as
the positive, but not so high that it may be a positive itself: its score lies in
a window that ends at a share of the positive's score. The windows of an
anchor's positives overlap. Their upper limits cut the scores into disjoint
slots, every task keeps the best few vectors of each slot, and so does every
merge. The best of a window are then found by reading its own slot and the ones
below it in descending order, so each vector is scored once for all positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.shared import prepare, stored
from orderscope.llm.vector_shards import as_long, best_first, shard_count, sound, stream_past, whole_numbers

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES, NEGATIVES = 5, 10
#: Per cent of the positive's score between which a negative's score lies.
WINDOW = (30, 90)
#: Anchors and vectors scored at a time.
ANCHORS, VECTORS = 256, 8192


def best_open(score: np.ndarray, open_: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, id, score) of the k best open entries of each row of a matrix of scores."""
    if score.shape[1] > k:
        edge = np.partition(np.where(open_, score, -np.inf), -k, axis=1)[:, -k]
        open_ = open_ & (score >= edge[:, None])
    row, column = np.nonzero(open_)
    best = best_first(row, score[row, column], ids[column], k)
    return row[best], ids[column[best]], score[row[best], column[best]]


def _hold(scale: int):
    def hold(rows: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return rows["id"].to_numpy(), rows["label"].to_numpy(), whole_numbers(rows["vector"], dims, scale)

    return hold


def _tiles(held: tuple, rows: pa.RecordBatch, dims: int, scale: int):
    """Scores of some anchors with some vectors: (first anchor, ids, same label, scores)."""
    ids, labels, x = held
    anchors, own = whole_numbers(rows["vector"], dims, scale), rows["label"].to_numpy()
    for a in range(0, len(anchors), ANCHORS):
        for v in range(0, len(x), VECTORS):
            span = slice(v, v + VECTORS)
            yield a, ids[span], own[a : a + ANCHORS, None] == labels[None, span], anchors[a : a + ANCHORS] @ x[span].T


def _nearest_positives(scale: int, k: int):
    def answer(held: tuple, rows: pa.RecordBatch, dims: int) -> pa.RecordBatch:
        anchor_ids, found = rows["anchor_id"].to_numpy(), []
        for a, ids, same, score in _tiles(held, rows, dims, scale):
            row, near, value = best_open(score, same & (ids != anchor_ids[a : a + ANCHORS, None]), ids, k)
            found.append((a + row, near, value))
        row, near, value = (np.concatenate(part) for part in zip(*found))
        best = best_first(row, value, near, k)
        return pa.record_batch([anchor_ids[row[best]], near[best], as_long(value[best])], names=["anchor_id", "id", "score"])

    return answer


def _slot_bests(scale: int, k: int):
    """Best vectors of another label in each slot between an anchor's ascending limits, `least` being the lowest score of use."""

    def answer(held: tuple, rows: pa.RecordBatch, dims: int) -> pa.RecordBatch:
        anchor_ids, least = rows["anchor_id"].to_numpy(), rows["least"].to_numpy().astype(np.float64)
        limits = rows["limits"].to_pylist()
        slots = max(map(len, limits))
        edges = np.array([[low - 1, *upper, *upper[-1:] * (slots - len(upper))] for low, upper in zip(least, limits)], np.float64)
        found = []
        for a, ids, same, score in _tiles(held, rows, dims, scale):
            edge = edges[a : a + ANCHORS]
            for slot in range(slots):
                inside = ~same & (score > edge[:, slot, None]) & (score <= edge[:, slot + 1, None])
                row, near, value = best_open(score, inside, ids, k)
                found.append(((a + row) * slots + slot, near, value))
        place, near, value = (np.concatenate(part) for part in zip(*found))
        best = best_first(place, value, near, k)
        anchor, slot = np.divmod(place[best], slots)
        return pa.record_batch(
            [anchor_ids[anchor], slot.astype(np.int32), near[best], as_long(value[best])], names=["anchor_id", "slot", "id", "score"]
        )

    return answer


def _keep_best(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW, scale: int = SCALE,
) -> DataFrame:
    """Hard negatives per anchor and positive: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    Components are multiplied by `scale` and rounded down; a score is the inner
    product with the anchor. Higher scores come first, ties by the smaller key.
    Anchors are the rows whose key `anchor_every` divides. An anchor's positives
    are its first `positives` other rows of the same label. Its negatives are, for
    each positive, the first `negatives` rows of other labels whose score is
    between the two per cents of the positive's in `window`, limits included.

    Rows without a key or label, and vectors that are null, empty or hold null or
    non-finite components take no part. Of rows that repeat a key, the one with
    the smallest label and then vector counts. Vectors of different length are
    not compared. Labels are integers. Anchors without positives or negatives, and
    empty tables, give no rows; other columns are not read. Scores are exact up
    to 2^53.
    """
    prepare(df.sparkSession)
    low, high = window
    whole = (
        df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
        .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & sound("vector"))
    )
    vectors = stored(
        whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*").withColumn("dims", F.size("vector")),
        "labelled-vectors",
    )
    shards = shard_count(vectors)
    anchors = vectors.filter(F.col("id") % anchor_every == 0).withColumnRenamed("id", "anchor_id")
    near = stream_past(vectors, anchors, shards, _hold(scale), _nearest_positives(scale, positives), "anchor_id long, id long, score long")
    pairs = stored(
        _keep_best(near, ["anchor_id"], positives).filter("score >= 0")  # below 0 the window is empty
        .select(F.col("anchor_id").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        .withColumn("below", F.expr(f"positive_score * {high} div 100")),
        "positives",
    )
    limits = pairs.groupBy("of").agg(
        F.sort_array(F.collect_set("below")).alias("limits"), F.expr(f"min(positive_score) * {low} div 100").alias("least")
    )
    asked = anchors.join(limits, F.col("anchor_id") == F.col("of")).drop("of")
    slots = stream_past(vectors, asked, shards, _hold(scale), _slot_bests(scale, negatives), "anchor_id long, slot int, id long, score long")
    # At most `positives * negatives` rows per anchor are left. In descending order, a window is a suffix of them.
    merged = _keep_best(slots, ["anchor_id", "slot"], negatives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "id"))).alias("ranked")
    )
    suffix = F.slice(F.filter("ranked", lambda n: -n["down"] <= F.col("below")), 1, negatives)
    inside = F.filter(suffix, lambda n: -n["down"] * 100 >= F.col("positive_score") * low)
    return (
        pairs.join(merged, F.col("of") == F.col("anchor_id"))
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("before", "negative"))
        .select(
            "anchor_id", "positive_id", (F.col("before") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
            "positive_score", (-F.col("negative.down")).alias("negative_score"),
        )
    )
