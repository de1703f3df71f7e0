"""Near-duplicate embeddings through navigable small-world graphs.

The vectors are dealt to shards and every shard builds a graph of its own. An
audit then searches it for vectors placed right at the similarity limit from
known members, and widens the search beam until enough of them are found. All
vectors are searched in all shards: the task that built a graph keeps it while
the vectors stream past. A search whose beam is full of
links is repeated with a wider one. Pairs count only if their cosine in double
precision reaches the limit, and each pair has two chances, one from either end.

Links are joined to components, and a last exact pass within each component
counts every vector's links. Identical vectors are handled as one with a number
of copies. Shards and the chunks of large components have a bounded
size, so no task holds a group that grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.components import connected_components
from orderscope.llm.local_union import LocalUnion
from orderscope.llm.shared import prepare, stored, table
from orderscope.llm.small_world import SmallWorld
from orderscope.llm.vector_shards import shard_count, stream_past

COSINE = 0.9
#: Vector components per graph at most on average, and least number of graphs.
GRAPH_COMPONENTS, LEAST_GRAPHS = 12_000_000, 4
#: Vectors of a component compared at a time.
CHUNK = 2000
#: Probes of an audit, the share of them to be found, and the narrowest beam.
PROBES, FOUND, BEAM = 400, 0.95, 32

def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Unit vectors in double precision."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks] or [np.zeros(0)])
    x = flat.astype(np.float64).reshape(-1, dims)
    x = x / np.abs(x).max(1, keepdims=True, initial=1e-300)  # keeps the squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def audited_beam(graph: SmallWorld, x: np.ndarray, cosine: float) -> int:
    """The narrowest beam that finds enough members from probes at the limit."""
    rng = np.random.default_rng(len(x))
    members = rng.choice(len(x), min(PROBES, len(x)), replace=False)
    aside = rng.normal(size=(len(members), x.shape[1]))
    aside -= (aside * x[members]).sum(1, keepdims=True) * x[members]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True) + 1e-300
    probes = cosine * x[members] + np.sqrt(1 - cosine**2) * aside
    beam = BEAM
    while beam < len(x):
        ids, near = graph.search(probes, beam)
        closer = near.min(1) >= cosine  # a beam full of nearer vectors is widened in the search itself
        if np.mean((ids == members[:, None]).any(1) | closer) >= FOUND:
            break
        beam *= 2
    return beam


def find_links(graph: SmallWorld, x: np.ndarray, queries: np.ndarray, beam: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, member) for all pairs found with at least the given cosine."""
    found, todo = [], np.arange(len(queries))
    while len(todo):
        beam = min(beam, len(x))
        ids, near = graph.search(queries[todo], beam)
        full = near.min(1) >= cosine - 1e-5 if beam < len(x) else np.zeros(len(todo), bool)
        row, column = np.nonzero((near >= cosine - 1e-5) & ~full[:, None])
        query, member = todo[row], ids[row, column]
        exact = np.einsum("ij,ij->i", queries[query], x[member]) >= cosine
        found.append((query[exact], member[exact]))
        todo, beam = todo[full], beam * 4
    return np.concatenate([f[0] for f in found] or [np.zeros(0, int)]), np.concatenate([f[1] for f in found] or [np.zeros(0, int)])


def _search(cosine: float) -> tuple[Callable, Callable]:
    """A shard's graph with its beam, and the links that it has for a batch of queries."""

    def hold(rows: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray, SmallWorld, int]:
        ids = rows["id"].to_numpy()
        order = np.random.default_rng(0).permutation(np.argsort(ids))  # the graph does not depend on how the vectors arrive
        x = _matrix(rows["vector"], dims)[order]
        graph = SmallWorld(x)
        return ids[order], x, graph, audited_beam(graph, x, cosine)

    def answer(held: tuple, rows: pa.RecordBatch, dims: int) -> pa.RecordBatch:
        members, x, graph, beam = held
        ids = rows["query_id"].to_numpy()
        query, member = find_links(graph, x, _matrix(rows["vector"], dims), beam, cosine)
        nodes, at = np.unique(np.concatenate([ids, members]), return_inverse=True)
        union = LocalUnion(len(nodes))
        union.add(at[query], at[len(ids) + member])
        a, b = union.links()
        return pa.record_batch([nodes[a], nodes[b]], names=["a", "b"])

    return hold, answer


def _count(cosine: float) -> Callable:
    """Links of each vector between two chunks of a component, or within one."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        x = _matrix(rows["vector"], len(rows["vector"][0]))
        ids, copies, chunk = (rows[c].to_numpy() for c in ("id", "copies", "own"))
        links = np.zeros(len(ids), np.int64)
        first = chunk == chunk.min()
        a, b = np.flatnonzero(first), np.flatnonzero(~first)
        if key[1].as_py() == key[2].as_py():
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            links = near @ copies
        elif len(b):
            near = x[a] @ x[b].T >= cosine
            links[a], links[b] = near @ copies[b], copies[a] @ near
        return pa.table({"of": ids, "links": links.astype(np.int64)})

    return run


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per row of `df`: key, n_links, component_id and kept.

    `n_links` counts the other rows with a cosine of at least `cosine` (above
    0), `component_id` is the smallest key that links reach, and `kept` marks
    the row that has it. Keys are integers and may repeat. Rows without a key link
    like others but give no component its name and are never kept. Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, and vectors of
    different length do not link. Repeated rows count as copies of each other.
    An empty table gives no rows; other columns are not read.
    """
    spark = df.sparkSession
    prepare(spark)
    source = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    classes = stored(
        source.filter(sound).groupBy("vector").agg(F.min("id").alias("key"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("vector")).withColumn("id", F.monotonically_increasing_id()),
        "vectors",
    )
    queries = classes.select(F.col("id").alias("query_id"), "dims", "vector")
    graphs = shard_count(classes, GRAPH_COMPONENTS, LEAST_GRAPHS)
    links = stream_past(classes.select("id", "dims", "vector"), queries, graphs, *_search(cosine), "a long, b long")
    groups = connected_components(links)

    joined = groups.union(groups.select("component", "component").distinct())
    sizes = joined.groupBy(F.col("component").alias("whole")).agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    placed = (
        joined.join(sizes, F.col("component") == F.col("whole")).withColumn("own", F.pmod(F.xxhash64("node"), F.col("chunks")))
        .select("node", "component", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other"))
        .select("node", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    counts = (
        classes.join(placed, F.col("id") == F.col("node")).select("component", "low", "high", "id", "copies", "own", "vector")
        .groupBy("component", "low", "high").applyInArrow(_count(cosine), "of long, links long")
        .groupBy("of").agg(F.sum("links").alias("links"))
    )
    first = (
        classes.join(joined, F.col("id") == F.col("node")).groupBy(F.col("component").alias("whole")).agg(F.min("key").alias("first"))
        .join(joined, F.col("whole") == F.col("component")).select("node", "first")
    )
    final = (
        classes.join(first, F.col("id") == F.col("node"), "left").join(counts, F.col("id") == F.col("of"), "left")
        .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("first")).alias("component_id"))
    )
    return source.join(final, F.when(sound, F.col("vector")) == F.col("same"), "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("same").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_vectors(table(spark, source_dir, "embeddings"))
