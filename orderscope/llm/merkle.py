"""Merkle manifest of a dataset: one hash for all rows and a proof for each.

Rows are leaves of one tree per group, sixteen to a node, and the groups' roots
are leaves of a last tree. A tree is cut into aligned subtrees of a bounded
number of leaves, each is built by one task, and their roots are the leaves of the
next round. Within a subtree the nodes are stored in van Emde Boas order: a tree
is split at half its height, the upper part comes first and each lower part
follows in one piece, down to single nodes. A node's place follows from its
level and number by arithmetic, for building as for reading siblings.

Proofs are handed down from the root, one list of siblings per subtree, and each
row is checked by folding its hash with its siblings up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.shared import prepare, stored, table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children per node, levels above the leaves in a subtree, and leaves per subtree.
FAN, STEPS = 16, 3
SPAN = FAN**STEPS
#: Characters of a digest as hex text.
HEX = 64

SUBTREE = "tree string, block long, total long, steps int, digest binary, nodes binary, ids array<string>, received array<binary>"
PATH = "array<struct<before:string,after:string>>"


def tree_nodes(height: int) -> int:
    return (FAN**height - 1) // (FAN - 1)


def node_place(height: int, level: int, number: np.ndarray) -> np.ndarray:
    """Places of nodes in the van Emde Boas order of a full tree; level 0 is its root."""
    if height == 1:
        return np.zeros_like(number)
    upper = (height + 1) // 2
    if level < upper:
        return node_place(upper, level, number)
    lower = height - upper
    part, within = np.divmod(number, FAN ** (level - upper))
    return tree_nodes(upper) + part * tree_nodes(lower) + node_place(lower, level - upper, within)


@cache
def level_places(height: int, level: int) -> np.ndarray:
    return node_place(height, level, np.arange(FAN**level))


def grow(leaves: np.ndarray, steps: int) -> np.ndarray:
    """All nodes of a subtree in storage order, from its leaves' digests (n x 32 bytes)."""
    nodes = np.zeros((tree_nodes(steps + 1), 32), np.uint8)
    row = leaves
    for level in range(steps, -1, -1):
        nodes[level_places(steps + 1, level)[: len(row)]] = row
        if level:
            text, run = row.tobytes().hex().encode(), FAN * HEX
            row = np.frombuffer(b"".join(sha256(text[i : i + run]).digest() for i in range(0, len(text), run)), np.uint8).reshape(-1, 32)
    return nodes


def _siblings(level: str, number: int) -> tuple[str, str]:
    """What stands before and after a node in its run."""
    start, at = number // FAN * FAN * HEX, number % FAN * HEX
    run = level[start : start + FAN * HEX]
    return run[:at], run[at + HEX :]


def leaf_paths(nodes: np.ndarray, steps: int, leaves: int, above: list) -> tuple[str, list[list[tuple[str, str]]]]:
    """The leaves as hex text, and for each one its siblings from there up to the root."""
    counts = [-(-leaves // FAN ** (steps - level)) for level in range(steps + 1)]
    levels = [nodes[level_places(steps + 1, level)[:n]].tobytes().hex() for level, n in enumerate(counts)]
    paths = [above]
    for level in levels[1:]:
        paths = [[_siblings(level, i), *paths[i // FAN]] for i in range(len(level) // HEX)]
    return levels[-1], paths


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    return reduce(lambda node, run: sha256((run[0] + node + run[1]).encode()).hexdigest(), path, digest)


def _grow_subtree(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    steps = rows["steps"][0].as_py()
    nodes = grow(np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint8).reshape(-1, 32), steps)
    made = [[key[0].as_py()], [key[1].as_py()], [rows["total"][0].as_py()], [steps], [nodes[0].tobytes()], [nodes.tobytes()], [rows["id"].to_pylist()], [rows["received"].to_pylist()]]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.binary())]
    return pa.table([pa.array(v, k) for v, k in zip(made, kinds)], names=["tree", "block", "total", "steps", "digest", "nodes", "ids", "received"])


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str, list]]:
    """Each stored subtree with its leaves and their paths."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
            above = [(run["before"], run["after"]) for run in row["path"]]
            yield row, *leaf_paths(nodes, row["steps"], len(row["ids"]), above)


def _hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for row, leaves, paths in _subtrees(batches):
        for at in range(0, len(paths), FAN * FAN):
            some = range(at, min(at + FAN * FAN, len(paths)))
            yield pa.record_batch([
                pa.array([row["tree"]] * len(some), pa.string()), pa.array([row["block"] * FAN ** row["steps"] + i for i in some], pa.int64()),
                pa.array([row["ids"][i] for i in some], pa.string()), pa.array([leaves[i * HEX : (i + 1) * HEX] for i in some]),
                pa.array([[{"before": b, "after": a} for b, a in paths[i]] for i in some], path),
            ], names=["tree", "place", "id", "leaf", "path"])


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, leaves, paths in _subtrees(batches):
        own = [leaves[i : i + HEX] for i in range(0, len(leaves), HEX)]
        proofs = [sha256("".join(b + a for b, a in path).encode()).hexdigest() for path in paths]
        folded = [fold(other.hex() if other else leaf, path) for leaf, other, path in zip(own, row["received"], paths)]
        yield pa.record_batch([
            pa.array(row["ids"], pa.string()), pa.array(own), pa.array([row["subroot"]] * len(own)), pa.array([row["root"]] * len(own)),
            pa.array(proofs), pa.array(folded), pa.array([f == row["root"] for f in folded]),
        ], names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value, or `-` for null."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _steps() -> Column:
    """Levels that a subtree of a tree with `total` leaves has above its leaves."""
    return sum(((F.col("total") > FAN**n).cast("int") for n in range(STEPS)), F.lit(0))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number each tree's leaves in the given order, from 0.

    The rows are sorted by range over all tasks, so a tree that holds most rows
    is spread as well. Only counts per task and tree are summed up in order.
    """
    ranked = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("row", 33)
    runs = ranked.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.min("row").alias("start"), F.count("*").alias("rows"))
    whole = Window.partitionBy("of")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("of", "part", "start", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"), F.sum("rows").over(whole).alias("total"))
    return ranked.join(runs, (F.col("tree") == F.col("of")) & (part == F.col("part"))).select(
        "tree", (F.col("row") - F.col("start") + F.col("earlier")).alias("place"), "total", "digest", "id", "received"
    )


def _build(leaves: DataFrame) -> list[DataFrame]:
    """Stored subtrees of all trees, one table per round from the leaves up."""
    rounds = []
    while True:
        block = F.floor(F.col("place") / SPAN).alias("block")
        subtrees = stored(leaves.withColumn("steps", _steps()).groupBy("tree", block).applyInArrow(_grow_subtree, SUBTREE), "subtrees")
        rounds.append(subtrees)
        leaves = subtrees.filter(F.col("total") > SPAN).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / SPAN).alias("total"), "digest",
            F.lit(None).cast("string").alias("id"), F.lit(None).cast("binary").alias("received"),
        )
        if leaves.isEmpty():
            return rounds


def _tops(rounds: list[DataFrame]) -> DataFrame:
    """Root of each tree and the round that reached it."""
    ends = [r.filter(F.col("total") <= SPAN).select("tree", "digest", F.lit(n).alias("round")) for n, r in enumerate(rounds)]
    return reduce(DataFrame.union, ends)


def _with_paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Subtrees of the first round with the siblings above each, given those above the trees' roots."""
    below = None
    for n in range(len(rounds) - 1, -1, -1):
        above = tops.filter(F.col("round") == n).select("tree", F.lit(0).cast("long").alias("block"), "path")
        if below is not None:
            above = above.union(below.select("tree", "place", "path"))
        found = rounds[n].join(above, ["tree", "block"])
        below = stored(found.mapInArrow(_hand_down, f"tree string, place long, id string, leaf string, path {PATH}"), "paths") if n else found
    return below


def prove_rows(
    df: DataFrame, key: str = "doc_id", group: str = "source", fields: tuple[str, ...] = FIELDS, received: dict[str, str] | None = None,
) -> DataFrame:
    """Manifest of a table, checked row by row: key, leaf, subroot, root,
    proof_sha256, folded_root, verified.

    `leaf` is the hash of the row's `fields`, `subroot` that of its group and
    `root` that of the table. `proof_sha256` is the hash of all siblings on the
    way from leaf to root. `received` names, for some of the fields, columns that
    hold the values as they arrived elsewhere; `folded_root` is the root that
    follows from the row as received, and `verified` says whether it is the true one.

    Groups stand in byte order, null first, and rows in the order of their keys,
    null first; rows that share a key are ordered by their hashes. Null and
    empty values hash differently. A group of one row has that row's hash as
    subroot. An empty table gives no rows. Columns that are not named are not read.
    """
    prepare(df.sparkSession)
    kind = df.schema[key].dataType
    leaf = row_digest([F.col(f) for f in fields])
    other = F.lit(None).cast("binary")
    if received:
        same = reduce(Column.__and__, (F.col(f).eqNullSafe(F.col(r)) for f, r in received.items()))
        other = F.when(~same, F.unhex(row_digest([F.col(received.get(f, f)) for f in fields])))
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null first, then byte order
    rows = df.select(named.alias("tree"), F.col(key).alias("key"), F.unhex(leaf).alias("digest"), F.col(key).cast("string").alias("id"), other.alias("received"))
    trees = _build(_placed(stored(rows, "digests"), ["key", "digest", "received"]))  # sorting looks at its input twice
    tops = stored(_tops(trees), "subroots")

    roots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.lit(None).cast("binary").alias("received"))
    last = _build(_placed(roots, ["id"]))
    root = _tops(last)
    first = _with_paths(last, root.withColumn("path", F.expr(f"cast(array() as {PATH})")))
    handed = stored(first.mapInArrow(_hand_down, f"tree string, place long, id string, leaf string, path {PATH}"), "paths")
    above = (
        handed.select(F.col("id").alias("tree"), F.col("leaf").alias("subroot"), "path")
        .join(tops.select("tree", "round"), "tree").crossJoin(F.broadcast(root.select(F.lower(F.hex("digest")).alias("root"))))
    )
    checked = (
        _with_paths(trees, above).join(above.select("tree", "subroot", "root"), "tree")
        .mapInArrow(_check, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    )
    return checked.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", key)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of all documents."""
    return prove_rows(table(spark, source_dir, "documents"))
