"""Union-find over the rows that one task holds."""

from __future__ import annotations

import numpy as np


class LocalUnion:
    """Components of the numbers 0..n-1; many links may be added at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = self.root[a], self.root[b]
            apart = low != high
            if not apart.any():
                return
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            np.minimum.at(self.root, np.maximum(low, high), np.minimum(low, high))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every number that has another root, and that root."""
        hung = np.flatnonzero(self.root != np.arange(len(self.root)))
        return hung, self.root[hung]
