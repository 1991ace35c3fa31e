"""Hierarchical navigable small-world graphs in NumPy, for unit vectors.

All searches of a batch advance together: in each step every query visits the
neighbours of its best node not visited yet. Nodes are numbered from the top
layer down, so that a layer's nodes are the first ones.
"""

from __future__ import annotations

import numpy as np

#: Neighbours a node keeps, candidates looked at when it is added, queries and nodes handled at once.
NEIGHBOURS, CANDIDATES, BATCH = 24, 32, 1024

#: Each layer holds this share of the nodes of the one below.
LAYER_SHARE = 1 / 16


class Graph:
    def __init__(self, vectors: np.ndarray):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n, self.layers = len(vectors), []
        sizes = [n]
        while sizes[-1] * LAYER_SHARE >= CANDIDATES:
            sizes.append(int(sizes[-1] * LAYER_SHARE))
        for size in reversed(sizes):
            self.layers.append(np.full((size, NEIGHBOURS), -1, np.int32))
            done = 0
            while done < size:
                new = np.arange(done, min(size, done + min(max(done, CANDIDATES), BATCH)))
                self._add(self.layers[-1], new)
                done = int(new[-1]) + 1

    def _add(self, layer: np.ndarray, new: np.ndarray) -> None:
        vectors = self.vectors[new]
        inside = vectors @ vectors.T
        np.fill_diagonal(inside, -np.inf)
        near = np.argsort(-inside, axis=1)[:, :CANDIDATES]
        found, likeness = new[near], np.take_along_axis(inside, near, 1)
        if new[0]:
            old, old_likeness = self._descend(vectors, CANDIDATES, known=int(new[0]))
            found, likeness = np.hstack([found, old]), np.hstack([likeness, old_likeness])
        layer[new] = self._choose(new, found, likeness)
        source, slot = np.nonzero(layer[new] >= 0)
        target, source = layer[new][source, slot], new[source]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[target], self.vectors[source]), target))
        target, source = target[order], source[order]
        node, head, many = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(head, many)
        close = rank < CANDIDATES
        incoming = np.full((len(node), CANDIDATES), -1, np.int64)
        incoming[np.repeat(np.arange(len(node)), many)[close], rank[close]] = source[close]
        mine = layer[node]
        incoming[(incoming[:, :, None] == mine[:, None, :]).any(2)] = -1
        found = np.hstack([mine, incoming])
        likeness = np.einsum("nkd,nd->nk", self.vectors[found], self.vectors[node])
        likeness[found < 0] = -np.inf
        layer[node] = self._choose(node, found, likeness)

    def _choose(self, nodes: np.ndarray, found: np.ndarray, likeness: np.ndarray) -> np.ndarray:
        """Neighbours in different directions first: those closer to the node
        than to any chosen before; then the nearest others."""
        order = np.argsort(-likeness, axis=1)
        found, likeness = np.take_along_axis(found, order, 1), np.take_along_axis(likeness, order, 1)
        chosen = np.zeros(found.shape, bool)
        for part in range(0, len(nodes), 256):
            rows = slice(part, part + 256)
            vectors = self.vectors[found[rows]]
            between = vectors @ vectors.transpose(0, 2, 1)
            closest = np.full(between.shape[:2], -np.inf, np.float32)
            for k in range(found.shape[1]):
                take = (likeness[rows, k] > closest[:, k]) & (likeness[rows, k] > -np.inf)
                chosen[rows, k] = take
                closest = np.where(take[:, None], np.maximum(closest, between[:, k]), closest)
        rank = np.where(likeness == -np.inf, 2, ~chosen)
        order = np.argsort(rank, axis=1, kind="stable")[:, :NEIGHBOURS]
        best = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(found, order, 1), -1)
        return np.pad(best, ((0, 0), (0, NEIGHBOURS - best.shape[1])), constant_values=-1)

    def _descend(self, queries: np.ndarray, beam: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes of the last layer, entered through those above."""
        start = np.arange(min(CANDIDATES, len(self.layers[0]), known))
        found = np.broadcast_to(start, (len(queries), len(start)))
        for layer in self.layers[:-1]:
            if len(layer) <= known:
                found = self._walk(layer, queries, found, 8)[0]
        return self._walk(self.layers[-1], queries, found, beam)

    def _walk(self, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.full((len(queries), beam), -1, np.int64)
        likeness = np.full((len(queries), beam), -np.inf, np.float32)
        visited = np.ones((len(queries), beam), bool)
        active = np.arange(len(queries))
        new = start.astype(np.int64)
        while len(active):
            close = np.einsum("qkd,qd->qk", self.vectors[new], queries[active])
            close[(new < 0) | (new[:, :, None] == nodes[active][:, None, :]).any(2)] = -np.inf
            all_close = np.hstack([likeness[active], close])
            order = np.argsort(-all_close, axis=1, kind="stable")[:, :beam]
            likeness[active] = np.take_along_axis(all_close, order, 1)
            nodes[active] = np.take_along_axis(np.hstack([nodes[active], new]), order, 1)
            visited[active] = np.take_along_axis(np.hstack([visited[active], np.zeros(new.shape, bool)]), order, 1)
            open_nodes = ~visited[active] & (likeness[active] > -np.inf)
            more = open_nodes.any(axis=1)
            active, at = active[more], open_nodes[more].argmax(axis=1)
            visited[active, at] = True
            new = layer[nodes[active, at]].astype(np.int64)
        return np.where(likeness > -np.inf, nodes, -1), likeness

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes most like each query, with cosines, best first; -1 fills up."""
        parts = [self._descend(queries[i:i + BATCH], beam, len(self.vectors)) for i in range(0, len(queries), BATCH)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def to_bytes(self) -> bytes:
        head = np.array([len(self.layers), *map(len, self.layers), *self.vectors.shape], np.int64)
        return b"".join([head.tobytes(), *(layer.tobytes() for layer in self.layers), self.vectors.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> Graph:
        count = int(np.frombuffer(data, np.int64, 1)[0])
        *sizes, n, width = np.frombuffer(data, np.int64, count + 2, 8).tolist()
        graph, at = cls.__new__(cls), 8 * (count + 3)
        graph.layers = []
        for size in sizes:
            graph.layers.append(np.frombuffer(data, np.int32, size * NEIGHBOURS, at).reshape(size, NEIGHBOURS))
            at += 4 * size * NEIGHBOURS
        graph.vectors = np.frombuffer(data, np.float32, n * width, at).reshape(n, width)
        return graph
