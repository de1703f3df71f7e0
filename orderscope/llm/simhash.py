"""SimHash near-duplicate detection with bit-sliced comparison.

Each text gets a 64-bit fingerprint, the majority of its shingles' hash bits.
Two fingerprints that differ in at most three bits agree entirely in two of
five blocks of bits, so only fingerprints that share a pair of blocks are
compared. Within such a bucket the comparison is bit-sliced: fingerprints are
stored as vertical bit planes, one machine word holds the same bit of 64 of
them, and carry-save counters add up 64 distances at a time. Words in which
every distance has passed the limit are dropped before the planes are through.

Exact copies share a fingerprint and are compared once. Buckets beyond
`CHUNK` fingerprints are split into chunks, and every pair of chunks is a
bucket of its own, so no task gathers a hot bucket. Tasks pass on spanning
links only, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.components import connected_components
from orderscope.llm.local_union import LocalUnion
from orderscope.llm.shared import prepare, stored, table

SHINGLE = 3
MOST_BITS = 3
SEED = 42
CHUNK = 4096
#: Rows compared at a time; a bucket is never cut.
ROWS_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority of the shingles' hash bits; 0 for a text without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    code = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (code(joined[a:b], SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())), "<u8", len(words) - k + 1
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(len(part), 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["key", "code"])

    return run


def _planes(codes: np.ndarray) -> np.ndarray:
    """[64, n / 64] words; bit j of word w in plane p is bit p of fingerprint 64 w + j."""
    bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near_pairs(codes: np.ndarray, group: np.ndarray, most: int = MOST_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints within `most` (at most 3) differing bits in the same group; groups are runs.

    Step s compares each fingerprint with the one s places further on.
    """
    n = len(codes)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
    room = ends - np.arange(n)  # step s stays in the group where s < room
    padded = np.zeros(-(-n // 64) * 64 + 64, np.uint64)
    padded[:n] = codes
    planes = _planes(padded)
    every = ~np.uint64(0)
    for step in range(1, int(room.max(initial=1))):
        valid = np.zeros(len(padded), bool)
        valid[:n] = room > step
        over = ~np.packbits(valid, bitorder="little").view(np.uint64)
        words = np.flatnonzero(over != every)
        over, skip, turn = over[words], step // 64, np.uint64(step % 64)
        one, two = np.zeros_like(over), np.zeros_like(over)
        last = planes.shape[1] - 1
        for p in range(64):
            plane = planes[p]
            other = plane[np.minimum(words + skip, last)]
            if turn:
                other = (other >> turn) | (plane[np.minimum(words + skip + 1, last)] << (np.uint64(64) - turn))
            bit = plane[words] ^ other
            carry = one & bit
            one ^= bit
            over |= two & carry
            two ^= carry
            if p % 8 == 7:
                keep = over != every
                if not keep.all():
                    words, over, one, two = words[keep], over[keep], one[keep], two[keep]
                if not len(words):
                    break
        if len(words):
            if most < 3:
                over |= two & one if most == 2 else two if most == 1 else two | one
            near = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
            row, bit = np.nonzero(near)
            at = words[row] * 64 + bit
            if len(at):
                yield at, at + step


def _compare(most: int):
    """Spanning links of the near fingerprints among rows sorted by bucket."""

    def links(codes: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
        union = LocalUnion(len(codes))
        for a, b in near_pairs(codes.view(np.uint64), group, most):
            union.add(a, b)
        a, b = union.links()
        return pa.RecordBatch.from_arrays([pa.array(codes[a]), pa.array(codes[b])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if held.shape[1] >= ROWS_AT_ONCE:
                cut = int(np.searchsorted(held[0], held[0, -1]))
                if cut:
                    yield links(held[1, :cut], held[0, :cut])
                    held = held[:, cut:]
        if held.shape[1]:
            yield links(held[1], held[0])

    return run


def _buckets(classes: DataFrame, chunk: int) -> DataFrame:
    """(bucket, code) for every pair of bit blocks, without lone fingerprints."""
    blocks = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
    part = [F.shiftrightunsigned("code", at).bitwiseAND(F.lit((1 << size) - 1)) for at, size in blocks]
    keys = [F.shiftleft(part[i], 13) + part[j] + F.lit(n << 26) for n, (i, j) in enumerate(combinations(range(5), 2))]
    rows = classes.select("code", F.explode(F.array(*keys)).alias("bucket"))
    many = rows.groupBy(F.col("bucket").alias("of")).agg(F.count("*").alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / chunk)
    own = F.pmod(F.xxhash64("code"), F.col("chunks"))
    pair = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda c: F.least(c, own) * F.col("chunks") + F.greatest(c, own))
    return (
        rows.join(many, F.col("bucket") == F.col("of")).withColumn("chunks", chunks)
        .select("code", F.explode(pair).alias("pair"), "bucket", "chunks")
        .select(F.when(F.col("chunks") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", "pair")).alias("bucket"), "code")
    )


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per row of `df`: key, fingerprint (16 hex digits) and component_id,
    the smallest key that links of at most `most_bits` (0 to 3) differing bits reach.

    Keys are integers; null ones have no say in `component_id`, which is null
    where a group has no others. Keys may repeat. Null texts and texts without words have fingerprint zero,
    which links like any other; texts shorter than a shingle are one shingle.
    Repeated rows come back repeated. An empty table gives no rows. Other
    columns are not read.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("most_bits must be 0 to 3: five blocks find pairs of at most three differing bits")
    prepare(df.sparkSession)
    source = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    codes = stored(source.mapInArrow(_fingerprints(shingle), "key long, code long"), "simhash-codes")
    classes = stored(codes.groupBy("code").agg(F.min("key").alias("key")), "simhash-classes")
    buckets = _buckets(classes, CHUNK)
    links = buckets.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "code").mapInArrow(_compare(most_bits), "a long, b long")
    groups = stored(
        classes.join(connected_components(links), F.col("code") == F.col("node"), "left").select("code", "key", F.coalesce("component", "code").alias("group")),
        "simhash-groups",
    )
    first = groups.groupBy(F.col("group").alias("same")).agg(F.min("key").alias("component_id"))
    final = groups.join(first, F.col("group") == F.col("same")).select(F.col("code").alias("of"), "component_id")
    return codes.join(final, F.col("code") == F.col("of")).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, source_dir, "documents"))
