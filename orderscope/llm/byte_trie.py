"""Prediction by partial matching over bytes, with all contexts held in sorted arrays.

A gram is a context of up to `order` bytes and the byte that follows, packed
into one integer with the latest byte lowest. Its context is the integer
without the lowest byte, the next shorter gram the integer without the highest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Taken off each count and given to the escape to the next shorter context.
DISCOUNT = 0.5


def grams(text: np.ndarray) -> np.ndarray:
    """The eight bytes that end at each byte from the eighth on."""
    eight = np.lib.stride_tricks.as_strided(text, (max(0, len(text) - 7), 8), (1, 1))
    return np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)


def suffix(keys: np.ndarray, size: int) -> np.ndarray:
    """The last `size` bytes of each gram."""
    return keys & _low(size)


def _low(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def _runs(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)


def shares(keys: np.ndarray, counts: np.ndarray, sizes: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size the distinct last bytes of the grams, sorted, and how often
    each follows its context, less the discount."""
    found = []
    for size in sizes:
        short = suffix(keys, size)
        order = np.argsort(short)
        first = _runs(short[order])
        short, n = short[order][first], np.add.reduceat(counts[order], first) if len(first) else counts
        first = _runs(short >> np.uint64(8))
        total = np.repeat(np.add.reduceat(n, first), np.diff(np.r_[first, len(n)])) if len(first) else n
        found.append((short, (n - DISCOUNT) / total))
    return found


class Places:
    """Hash table from distinct keys to their positions, for many keys at a time."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.at = np.full(1 << self.bits, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        slot = self._slot(keys)
        while len(left):
            free = self.at[slot] < 0
            self.at[slot[free]] = left[free]  # of several keys the last one gets the slot
            out = self.at[slot] != left
            left, slot = left[out], self._next(slot[out])
        self.keys[self.at >= 0] = keys[self.at[self.at >= 0]]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted key, or -1."""
        slot = self._slot(wanted)
        found = self.at[slot]
        left = np.flatnonzero((self.keys[slot] != wanted) & (found >= 0))
        slot = slot[left]
        while len(left):
            slot = self._next(slot)
            found[left] = self.at[slot]
            more = (self.keys[slot] != wanted[left]) & (found[left] >= 0)
            left, slot = left[more], slot[more]
        return found


class HeldGrams:
    """Log probabilities of some grams of the greatest size, as the full trie has them."""

    def __init__(self, keys: np.ndarray, shares: np.ndarray):
        self.grams, self.costs = Places(keys), np.append(np.log(shares), np.nan)

    def log_probability(self, wanted: np.ndarray) -> np.ndarray:
        """Natural logarithm of each gram's last byte given its context; not a number where the gram is not held."""
        return self.costs[self.grams.find(wanted)]


@dataclass
class Level:
    """Log probabilities of the grams of one order, and what a byte that its
    context has not seen pays before the next shorter context codes it."""

    grams: Places
    costs: np.ndarray
    contexts: Places
    escapes: np.ndarray


class ByteTrie:
    """Code lengths by partial matching. The longest known context codes a byte
    it has seen; otherwise the byte escapes to the next shorter context, in which
    the bytes that the longer one has seen are excluded. Bytes never seen at all
    share the last escape evenly.

    `shares` has, from the shortest grams to the longest, sorted grams and how
    often each follows its context, less the discount. What the grams of a
    context lack to one is its escape. They continue the levels of `shorter`, if given."""

    def __init__(self, shares: list[tuple[np.ndarray, np.ndarray]], shorter: ByteTrie | None = None):
        self.levels: list[Level] = list(shorter.levels) if shorter else []
        for k, (keys, share) in enumerate(shares, len(self.levels)):
            self.levels.append(self._level(k, keys, share))

    def _level(self, k: int, keys: np.ndarray, shares: np.ndarray) -> Level:
        contexts = keys >> np.uint64(8)
        first = _runs(contexts)
        if not len(first):
            return Level(Places(keys), shares, Places(contexts), shares)
        free = 1 - np.add.reduceat(shares, first)
        if k:
            shorter = self.levels[k - 1]
            left = 1 - np.add.reduceat(np.exp(shorter.costs[shorter.grams.find(keys & _low(k))]), first)
        else:
            left = 256 - np.diff(np.r_[first, len(keys)])
        return Level(Places(keys), np.log(shares), Places(contexts[first]), np.log(free) - np.log(np.maximum(left, 1e-9)))

    def log_probability(self, wanted: np.ndarray) -> np.ndarray:
        """Natural logarithm of each gram's last byte given its context."""
        out, open_ = np.zeros(len(wanted)), np.arange(len(wanted))
        for k in reversed(range(len(self.levels))):
            level, part = self.levels[k], wanted[open_] & _low(k + 1)
            at = level.grams.find(part)
            hit = at >= 0
            out[open_[hit]] += level.costs[at[hit]]
            open_, part = open_[~hit], part[~hit]
            at = level.contexts.find(part >> np.uint64(8))
            out[open_[at >= 0]] += level.escapes[at[at >= 0]]
        if not self.levels or not len(self.levels[0].costs):
            out[open_] -= np.log(256)
        return out
