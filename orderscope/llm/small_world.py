"""Hierarchical navigable small-world graph over unit vectors, searched and
built for many vectors at a time."""

from __future__ import annotations

import numpy as np

#: Neighbours per node, nodes per node of the next layer, and the width of the beam while building.
DEGREE, FAN, BUILD_BEAM = 24, 16, 48
#: Most nodes of the top layer, which is compared as a whole.
TOP = 64
VISITED_BYTES = 1 << 26


class SmallWorld:
    """Node i is row i of `vectors`; layer k holds the first sizes[k] nodes."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.x = np.ascontiguousarray(vectors, np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(sizes[-1] // FAN)
        self.top = sizes[-1]
        self.layers = [] if layers is None else layers  # the layers below the top, widest last
        if layers is None:
            for size in sizes[-2::-1]:
                self.layers.append(self._build(size))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and similarities of each query's beam; -1 and -inf where it is not full."""
        queries = np.ascontiguousarray(queries, np.float32)
        ids = np.full((len(queries), beam), -1)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        step = max(16, min(256, VISITED_BYTES // max(1, len(self.x))))
        for at in range(0, len(queries), step):
            part = slice(at, at + step)
            found = self._descend(queries[part], self.layers, beam)
            ids[part, : found[0].shape[1]], near[part, : found[1].shape[1]] = found
        return ids, near

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray], beam: int) -> tuple[np.ndarray, np.ndarray]:
        near = queries @ self.x[: self.top].T
        ids = np.argsort(-near, axis=1)[:, : max(beam, 4) if not layers else 4]
        near = np.take_along_axis(near, ids, 1)
        for depth, layer in enumerate(layers):
            width = beam if depth == len(layers) - 1 else 12
            ids, near = self._beam(queries, layer, ids[:, :4], near[:, :4], width)
        return ids, near

    def _beam(self, queries: np.ndarray, layer: np.ndarray, ids: np.ndarray, near: np.ndarray, width: int, grow: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Expand the best open nodes of every query's beam until none is open."""
        n = len(queries)
        beam = np.full((n, width), -1)
        sims = np.full((n, width), -np.inf, np.float32)
        done = np.ones((n, width), bool)
        k = min(width, ids.shape[1])
        beam[:, :k], sims[:, :k], done[:, :k] = ids[:, :k], near[:, :k], ids[:, :k] < 0
        seen = np.zeros((n, len(layer) + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = True
        np.put_along_axis(seen, ids, True, 1)
        live = np.arange(n)
        grow = min(grow, width)
        while True:
            open_sims = np.where(done[live], -np.inf, sims[live])
            pick = np.argpartition(-open_sims, grow - 1, axis=1)[:, :grow]
            fresh = np.take_along_axis(open_sims, pick, 1) > -np.inf
            some = fresh.any(1)
            if not some.any():
                return beam, sims
            live, pick, fresh = live[some], pick[some], fresh[some]
            done[live[:, None], pick] = True
            around = layer[np.where(fresh, beam[live[:, None], pick], 0)]
            around[~fresh] = -1
            around = around.reshape(len(live), -1)
            new = ~seen[live[:, None], around]
            row, column = np.nonzero(new)
            node = around[row, column]
            seen[live[row], node] = True
            score = np.full(around.shape, -np.inf, np.float32)
            score[row, column] = np.einsum("ij,ij->i", self.x[node], queries[live[row]])
            if grow > 1:  # a node may be next to several expanded ones: keep it once
                first = np.unique(row * np.int64(len(layer) + 1) + node, return_index=True)[1]
                once = np.zeros(len(row), bool)
                once[first] = True
                score[row[~once], column[~once]] = -np.inf
            both = np.concatenate([sims[live], score], 1)
            best = np.argpartition(-both, width - 1, axis=1)[:, :width]
            sims[live] = np.take_along_axis(both, best, 1)
            beam[live] = np.take_along_axis(np.concatenate([beam[live], around], 1), best, 1)
            done[live] = np.take_along_axis(np.concatenate([done[live], score == -np.inf], 1), best, 1)

    def _build(self, size: int) -> np.ndarray:
        """Insert the layer's nodes in growing batches; a batch also meets itself."""
        layer = np.full((size, DEGREE), -1, np.int32)
        at = 0
        while at < size:
            new = np.arange(at, min(size, at + max(TOP, min(at, 512))))
            own = self.x[new] @ self.x[new].T
            np.fill_diagonal(own, -np.inf)
            k = min(BUILD_BEAM, len(new))
            near_new = np.argpartition(-own, k - 1, axis=1)[:, :k]
            ids, sims = new[near_new], np.take_along_axis(own, near_new, 1)
            if at:
                start = self._descend(self.x[new], self.layers, 4)[0][:, :4] % at
                start[:, 1:][start[:, 1:] == start[:, :1]] = -1
                known = np.where(start < 0, -np.inf, np.einsum("ijk,ik->ij", self.x[start], self.x[new])).astype(np.float32)
                found = self._beam(self.x[new], layer[:at], start, known, BUILD_BEAM)
                ids, sims = np.concatenate([ids, found[0]], 1), np.concatenate([sims, found[1]], 1)
            layer[new] = self._choose(ids, sims)
            self._link_back(layer, new)
            at = int(new[-1]) + 1
        return layer

    def _choose(self, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Neighbours that are nearer to the node than to each other; room left over goes to the next best."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, :BUILD_BEAM]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        x = self.x[ids]
        mutual = x @ x.transpose(0, 2, 1)
        picked = np.zeros(ids.shape, bool)
        same = np.zeros(ids.shape, bool)
        count = np.zeros(len(ids), int)
        for c in range(ids.shape[1]):
            valid = sims[:, c] > -np.inf
            same[:, c] = ((ids[:, :c] == ids[:, c : c + 1]) & (sims[:, :c] > -np.inf)).any(1) | ~valid
            closest = np.where(picked, mutual[:, :, c], -np.inf).max(1)
            picked[:, c] = ~same[:, c] & (closest < sims[:, c]) & (count < DEGREE)
            count += picked[:, c]
        rank = np.argsort(np.where(picked, 0, np.where(same, 2, 1)), axis=1, kind="stable")[:, :DEGREE]
        out = np.full((len(ids), DEGREE), -1)
        out[:, : rank.shape[1]] = np.where(np.take_along_axis(same, rank, 1), -1, np.take_along_axis(ids, rank, 1))
        return out

    def _link_back(self, layer: np.ndarray, new: np.ndarray) -> None:
        """Let the chosen neighbours know the new nodes, within the same degree."""
        row, column = np.nonzero(layer[new] >= 0)
        to, source = layer[new[row], column], new[row]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        for low, high in ((0, DEGREE), (DEGREE, 4 * DEGREE), (4 * DEGREE, len(layer))):
            some = (count > low) & (count <= high)
            if not some.any():
                continue
            width = int(count[some].max())
            for part in np.array_split(np.flatnonzero(some), max(1, some.sum() * width // 20_000)):
                slots = first[part, None] + np.arange(width)
                added = np.where(np.arange(width) < count[part, None], source[np.minimum(slots, len(source) - 1)], -1)
                ids = np.concatenate([layer[nodes[part]], added], 1)
                sims = np.einsum("ijk,ik->ij", self.x[ids], self.x[nodes[part]])
                layer[nodes[part]] = self._choose(ids, np.where(ids < 0, -np.inf, sims))
