"""Suffix trees of number sequences, for common prefixes of any two suffixes in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``sequence``, built from left to right in linear time.

    The last number must stand nowhere else. ``walk`` visits the leaves in the order of their
    suffixes. Of the Euler tour around the tree only the shallowest node between neighbouring
    leaves matters to ``common``: it is the one where their paths part.
    """

    def __init__(self, sequence: list[int]) -> None:
        self.size = size = len(sequence)
        self.signs = signs = max(sequence) + 1
        start, stop, link, leaf = [0], [0], [0], [-1]
        edges: dict[int, int] = {}  # by node and first number
        node = edge = length = waiting = leaves = 0
        for i, sign in enumerate(sequence):
            unlinked = 0
            waiting += 1
            while waiting:
                if not length:
                    edge = i
                key = node * signs + sequence[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    begin = start[child]
                    along = stop[child] - begin
                    if length >= along:
                        edge += along
                        length -= along
                        node = child
                        continue
                    if sequence[begin + length] == sign:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = len(start)  # the edge parts here
                    start.append(begin)
                    stop.append(begin + length)
                    link.append(0)
                    leaf.append(-1)
                    edges[key] = inner
                    start[child] = begin + length
                    edges[inner * signs + sequence[begin + length]] = child
                    edges[inner * signs + sign] = inner + 1
                    if unlinked:
                        link[unlinked] = inner
                    unlinked = inner
                start.append(i)
                stop.append(size)
                link.append(0)
                leaf.append(leaves)
                leaves += 1
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.start, self.stop, self.leaf = start, stop, leaf
        keys = np.fromiter(edges.keys(), dtype=np.int64, count=len(edges))
        self.parents, self.firsts = np.divmod(keys, signs)
        self.children = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))

    def walk(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of their numbers, which ``order`` ranks, and how long a prefix each
        has in common with the one before."""
        sequence = np.lexsort((-order[self.firsts], self.parents))  # the last one pushed is visited first
        children = self.children[sequence].tolist()
        cuts = np.searchsorted(self.parents[sequence], np.arange(len(self.start) + 1)).tolist()
        start, stop, leaf = self.start, self.stop, self.leaf
        depth, parting, apart = [0] * len(start), 0, False
        suffixes, common = [], []
        stack, above = [0], [0]
        while stack:
            node, up = stack.pop(), above.pop()
            if apart:
                parting, apart = up, False
            if leaf[node] >= 0:
                suffixes.append(leaf[node])
                common.append(parting)
                apart = True
                continue
            depth[node] = here = up + stop[node] - start[node]
            own = children[cuts[node] : cuts[node + 1]]
            stack += own
            above += [here] * len(own)
        return np.array(suffixes, dtype=np.int64), np.array(common, dtype=np.int64)


class CommonPrefixes:
    """Lengths of common prefixes, from the suffixes in order and their neighbours' common prefixes."""

    def __init__(self, suffixes: np.ndarray, common: np.ndarray) -> None:
        self.rank = np.empty(len(suffixes), dtype=np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [common.astype(np.int32)]  # row k: over 2**k neighbours
        while 2 << (len(self.least) - 1) <= len(common):
            row, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(row[:-step], row[step:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes ``a`` and ``b``, which must differ."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            own, row = level == k, self.least[k]
            out[own] = np.minimum(row[first[own]], row[last[own] - (1 << k) + 1])
        return out
