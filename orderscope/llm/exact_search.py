"""Exact top-k search by inner product with block-at-a-time pruning.

A shard's vectors are put into an order in which like ones are neighbours and
cut into blocks of consecutive ones. A dimension with the sign of the query's
component is a term, and each block keeps the largest value that a term has in
it. Their weighted sum bounds what any vector of the block can score. A query
takes the blocks in descending order of that bound, scores whole blocks through
their matrix, and stops once the next bound is below its k-th best score.
Nothing is skipped that could belong to the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.shared import prepare, stored, table
from orderscope.llm.vector_shards import as_long, best_first, shard_count, sound, stream_past, whole_numbers

SCALE = 64
RESULTS = 20
QUERY_EVERY = 20
#: Vectors per block, and queries that go through the blocks together.
BLOCK, TOGETHER = 256, 1024


def order_by_likeness(x: np.ndarray, groups: int) -> np.ndarray:
    """An order of the rows that brings like directions together."""
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    centres = unit[np.linspace(0, len(x) - 1, groups).astype(int)]
    for _ in range(3):
        nearest = np.concatenate([(unit[i : i + 8192] @ centres.T).argmax(1) for i in range(0, len(x), 8192)])
        order = np.argsort(nearest, kind="stable")
        present, first = np.unique(nearest[order], return_index=True)
        centres = np.add.reduceat(unit[order], first)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
    return order


class BlockIndex:
    """Blocks of vectors with the extreme values of each dimension."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, block: int = BLOCK):
        first = np.argsort(ids)
        order = first[order_by_likeness(x[first], -(-len(x) // block))]
        self.ids, self.x, self.block = ids[order], x[order], block
        starts = np.arange(0, len(x), block)
        self.high, self.low = np.maximum.reduceat(self.x, starts), np.minimum.reduceat(self.x, starts)
        self.scored = 0

    def search(self, own: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of each query's k best vectors with another id than its own."""
        bounds = np.maximum(q, 0) @ self.high.T + np.minimum(q, 0) @ self.low.T
        blocks = np.argsort(-bounds, axis=1, kind="stable")
        least, open_ = np.full(len(q), -np.inf), np.arange(len(q))
        query, ids, score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
        for turn in range(len(self.high)):
            block = blocks[open_, turn]
            go_on = bounds[open_, block] >= least[open_]
            open_, block = open_[go_on], block[go_on]
            if not len(open_):
                break
            order = np.argsort(block, kind="stable")
            numbers, first = np.unique(block[order], return_index=True)
            found = [(query, ids, score)]
            for number, at in zip(numbers.tolist(), np.split(open_[order], first[1:])):
                span = slice(number * self.block, (number + 1) * self.block)
                near = q[at] @ self.x[span].T
                self.scored += near.size
                row, column = np.nonzero((near >= least[at, None]) & (self.ids[span] != own[at, None]))
                found.append((at[row], self.ids[span][column], near[row, column]))
            query, ids, score = (np.concatenate(part) for part in zip(*found))
            best = best_first(query, score, ids, k)
            query, ids, score = query[best], ids[best], score[best]
            full = np.flatnonzero(np.bincount(query, minlength=len(q)) == k)
            least[full] = score[np.searchsorted(query, full, "right") - 1]
        return query, ids, score


def top_scores(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding",
    query_every: int = QUERY_EVERY, results: int = RESULTS, scale: int = SCALE,
) -> DataFrame:
    """The vectors with the highest inner products for every query: query_id, rank, vec_id, score.

    Components are multiplied by `scale` and rounded down. Queries are the rows
    whose key `query_every` divides; a query is compared with all rows but its
    own. Equal scores are ordered by the smaller key. A query gets `results`
    rows, or as many as there are.

    Rows without a key, and vectors that are null, empty or hold null or
    non-finite components take no part. Of rows that repeat a key, the one with
    the smallest vector counts. Vectors of different length are not compared. An
    empty table gives no rows; other columns are not read. Scores are exact up to
    2^53.
    """
    prepare(df.sparkSession)

    def hold(rows: pa.Table, dims: int) -> BlockIndex:
        return BlockIndex(rows["id"].to_numpy(), whole_numbers(rows["vector"], dims, scale))

    def answer(index: BlockIndex, rows: pa.RecordBatch, dims: int) -> pa.RecordBatch:
        own, q = rows["query_id"].to_numpy(), whole_numbers(rows["vector"], dims, scale)
        found = []
        for at in range(0, len(own), TOGETHER):
            query, ids, score = index.search(own[at : at + TOGETHER], q[at : at + TOGETHER], results)
            found.append((own[at + query], ids, as_long(score)))
        return pa.record_batch([np.concatenate(part) for part in zip(*found)], names=["query_id", "vec_id", "score"])

    vectors = stored(
        df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).filter(F.col("id").isNotNull() & sound("vector"))
        .groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector")),
        "search-vectors",
    )
    queries = vectors.filter(F.col("id") % query_every == 0).select(F.col("id").alias("query_id"), "dims", "vector")
    found = stream_past(vectors, queries, shard_count(vectors), hold, answer, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= results).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest-scoring other embeddings of every twentieth one."""
    return top_scores(table(spark, source_dir, "embeddings"))
