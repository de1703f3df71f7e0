"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table: a permutation given by an offset and a step. The shards take turns, and
on its turn a shard claims the first free slot of its order. All shards end up
with nearly the same number of slots, and a change of the shard list moves few
slots beside those of the shards that changed. The table's size is fixed, so
it travels as a constant in the plan and places a row in constant time,
without a shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.shared import table

SLOTS = 65_537
SHARDS = 256


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard number of each slot. `slots` is prime and at least the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("the number of slots must be a prime, and no smaller than the number of shards")
    owner = np.full(slots, -1, np.int32)
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "little") % slots)
        step.append(int.from_bytes(digest[8:16], "little") % (slots - 1) + 1 if slots > 2 else 1)
    free = slots
    while free:
        for shard in range(len(shards)):
            at = place[shard]
            while owner[at] >= 0:
                at = (at + step[shard]) % slots
            owner[at] = shard
            place[shard] = (at + step[shard]) % slots
            free -= 1
            if not free:
                break
    return owner


def shard_of(keys: list[Column], shards: list[str], slots: int = SLOTS) -> tuple[Column, Column]:
    """Slot and shard number for a row's key columns."""
    owners = F.split(F.lit(",".join(map(str, slot_table(shards, slots)))), ",").cast("array<int>")
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    return slot, F.element_at(owners, slot + 1)


def place_rows(df: DataFrame, keys: list[str], shards: int | list[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Add `slot` and `shard` (columns of these names are replaced).

    Equal keys go to the same shard. A row whose keys are all null is placed by
    its other columns, so that such rows do not pile up on one shard.
    """
    names = [f"shard-{i:05d}" for i in range(shards)] if isinstance(shards, int) else shards
    rest = [F.col(f"`{c}`") for c, kind in df.dtypes if c not in keys and not kind.startswith(("map", "variant"))]
    missing = F.lit(True)
    for k in keys:
        missing = missing & F.col(k).isNull()
    slot, shard = shard_of([*(F.col(k) for k in keys), F.when(missing, F.xxhash64(*rest) if rest else F.lit(0))], names, slots)
    return df.withColumns({"slot": slot, "shard": shard})


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their shard, out of 256."""
    return place_rows(table(spark, source_dir, "documents"), ["doc_id"])
