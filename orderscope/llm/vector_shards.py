"""Queries streamed past shards of vectors.

Scoring a set of queries against all vectors is a matter of moving little. Each
shard holds a bounded number of vectors, one task loads it once, and the queries
pass by in batches: a query is sent once to every shard, a vector to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vector components per shard at most on average, and least number of shards.
SHARD_COMPONENTS, LEAST_SHARDS = 4_000_000, 8
#: Scores and their inputs are held within these limits. Sums up to 2^53 are exact.
LARGEST = float(1 << 62)


def sound(vector: str) -> Column:
    """Whether a vector has components and none of them is null or not finite."""
    fits = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & fits, F.lit(False))


def shard_count(vectors: DataFrame, most: int = SHARD_COMPONENTS, least: int = LEAST_SHARDS) -> int:
    """Shards for a table with the column `dims`."""
    components = vectors.agg(F.sum(F.col("dims").cast("long"))).first()[0] or 0
    return max(least, -(-components // most))


def whole_numbers(column: pa.Array | pa.ChunkedArray, dims: int, scale: int) -> np.ndarray:
    """Components times `scale`, rounded down, as one matrix of doubles."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks])
    return np.clip(np.floor(flat.astype(np.float64) * scale), -LARGEST, LARGEST).reshape(-1, dims)


def as_long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -LARGEST, LARGEST).astype(np.int64)


def best_first(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where each query's k highest scores are, in order; ties go to the smaller id."""
    order = np.lexsort((ids, -score, query))
    ordered = query[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(order)])
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < k]


def stream_past(
    vectors: DataFrame, queries: DataFrame, shards: int,
    hold: Callable[[pa.Table, int], object], answer: Callable[[object, pa.RecordBatch, int], pa.RecordBatch], schema: str,
) -> DataFrame:
    """Show every query to every shard.

    `vectors` needs `id` and `dims`, `queries` needs `dims`; their other columns
    reach the two functions, null where only the other side has them. `hold`
    makes of a shard's vectors what `answer` needs for a batch of queries. Only
    vectors of equal length meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, loaded, held = None, [], None
        for batch in batches:
            place = np.stack([batch[c].to_numpy() for c in ("shard", "dims", "asks")])
            cuts = (np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1).tolist()
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == stop:
                    continue
                shard, dims, asks = place[:, start].tolist()
                if (shard, dims) != at:
                    at, loaded, held = (shard, dims), [], None
                part = batch.slice(start, stop - start)
                if not asks:
                    loaded.append(part)
                elif loaded or held is not None:
                    if held is None:
                        held, loaded = hold(pa.Table.from_batches(loaded), dims), []
                    yield answer(held, part, dims)

    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(0))
    asking = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(1))
    both = placed.unionByName(asking, allowMissingColumns=True)
    return both.repartitionById(shards, "shard").sortWithinPartitions("shard", "dims", "asks").mapInArrow(run, schema)
