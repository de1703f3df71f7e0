"""Token ids packed into rows of fixed length.

Texts are tokenized, each followed by an end token, and packed best-fit
decreasing: the longest remaining piece goes to the open row with the least
room that still takes it, found through a segment tree over the room left.
Documents longer than a row are split without loss; their full rows stand
alone and the rest is packed like any other piece.

Each task packs its own documents as they come, a few million tokens at a time,
so nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.shared import prepare, table

ROW_TOKENS = 2048
#: Tokens that a task packs together.
POOL_TOKENS = 4_000_000
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern reads it, so much of it that the pattern would exhaust the stack.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")

PACKED = "ids binary, positions binary, cu_seqlens array<int>, doc_ids array<bigint>, parts array<int>, n_tokens int"


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes, split: str = SPLIT):
    """Byte-level tokenizer from the content of a rank file; the id after the last rank ends a text."""
    import tiktoken

    codes = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, filter(None, ranks.splitlines()))}
    return tiktoken.Encoding("from-ranks", pat_str=split, mergeable_ranks=codes, special_tokens={}), max(codes.values()) + 1


def encode(encoding, text: str) -> list[int]:
    """Token ids of a text. Long white space is cut off where the default pattern
    cuts it anyway: before its last character, or not at all at the end of the text."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text) if encoding._pat_str == SPLIT else ():
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


class RoomTree:
    """Open rows by the room they have left, with search for the tightest fit."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        at = room + self.leaves
        while at:
            self.count[at] += 1
            at //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least `size`."""
        at = size + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: go up until there is a subtree to the right
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        while at:
            self.count[at] -= 1
            at //= 2
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], most: int) -> list[list[int]]:
    """Rows of piece numbers, none above `most` in all; every size is 1 to `most`."""
    rows: list[list[int]] = []
    tree = RoomTree(most)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, row = tree.take(sizes[piece]) or (most, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            tree.put(room - sizes[piece], row)
    return rows


def _pack(pieces: list[tuple[int | None, int, np.ndarray]], width: int, end: int, kind: str) -> pa.RecordBatch:
    rows = best_fit([len(ids) for _, _, ids in pieces], width)
    matrix = np.full((len(rows), width), end, kind)
    places = np.zeros((len(rows), width), kind)
    ends, keys, parts = [], [], []
    for n, row in enumerate(rows):
        at = [0]
        for piece in row:
            ids = pieces[piece][2]
            matrix[n, at[-1] : at[-1] + len(ids)] = ids
            places[n, at[-1] : at[-1] + len(ids)] = np.arange(len(ids))
            at.append(at[-1] + len(ids))
        ends.append(at)
        keys.append([pieces[p][0] for p in row])
        parts.append([pieces[p][1] for p in row])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r.tobytes() for r in matrix], pa.binary()), pa.array([r.tobytes() for r in places], pa.binary()),
            pa.array(ends, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int32())),
            pa.array([e[-1] for e in ends], pa.int32()),
        ],
        names=["ids", "positions", "cu_seqlens", "doc_ids", "parts", "n_tokens"],
    )


def _packs(ranks: bytes, split: str, width: int, pool: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = tokenizer(ranks, split)
        kind = "<u2" if max(end, width) < 1 << 16 else "<u4"
        pieces, held = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(encoding, text.as_py() or "") + [end], kind)
                pieces += [(key, part, ids[at : at + width]) for part, at in enumerate(range(0, len(ids), width))]
                held += len(ids)
                if held >= pool:
                    yield from _slices(_pack(pieces, width, end, kind))
                    pieces, held = [], 0
        if pieces:
            yield from _slices(_pack(pieces, width, end, kind))

    return run


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def pack_tokens(df: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", width: int = ROW_TOKENS, split: str = SPLIT) -> DataFrame:
    """Packed rows of `width` tokens.

    `ids` holds the row's token ids and `positions` each token's place in its
    piece, starting anew at every piece; both are little-endian unsigned
    integers, of two bytes if all ids and places fit, else of four.
    `cu_seqlens` are the bounds of the pieces, `doc_ids` their documents and
    `parts` their numbers within the document. Room left over after `n_tokens`
    is filled with the end token at position 0. `unpack` reads a row back.

    Null and empty texts are a lone end token. Keys are integers or null, and
    repeated rows are packed each on its own. An empty table gives no rows;
    other columns are not read.
    """
    spark = df.sparkSession
    prepare(spark)
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    source = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(_packs(ranks, split, width, POOL_TOKENS), PACKED)


def unpack(row, width: int = ROW_TOKENS) -> list[tuple[int | None, int, np.ndarray]]:
    """(document, part, token ids) for each piece of a packed row."""
    ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // width}")
    bounds = row["cu_seqlens"]
    return [(d, p, ids[a:b]) for d, p, a, b in zip(row["doc_ids"], row["parts"], bounds, bounds[1:])]


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as packed token rows."""
    return pack_tokens(table(spark, source_dir, "documents"), default_ranks())
