"""A tree of token bitmaps that finds the similar pairs of a group without trying them all."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

FANOUT = 16
BITS = 2048


class SignatureTree:
    """Sets of tokens under nodes that hold their bitmaps, combined by OR, and their range of sizes.

    Two nodes can only hold a similar pair if their size ranges are near each other
    and their common bits leave room for the overlap it needs. :meth:`links` walks the
    tree against itself and tries what remains. It skips what is connected already, so
    a group of near copies costs about one trial per set, not one per pair.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, similar: Callable[[int, int], bool], overlap: float, ratio: float):
        self.similar, self.overlap, self.ratio = similar, overlap, ratio
        self.parent = list(range(len(sets)))
        self.order = sorted(range(len(sets)), key=lambda i: (sets[i][:4].tolist(), sizes[i]))
        if len(sets) <= FANOUT:
            self.levels = []
            return
        bits = np.zeros((len(sets), BITS), bool)
        for row, i in enumerate(self.order):
            bits[row, (sets[i] % BITS).astype(np.int64)] = True
        held = np.array([len(sets[i]) for i in self.order])
        size = np.asarray(sizes)[self.order]
        level = (np.packbits(bits, axis=1).view(np.uint64), held - bits.sum(axis=1), held, size, size)
        self.levels = [level]
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), FANOUT)
            how = (np.bitwise_or, np.maximum, np.minimum, np.minimum, np.maximum)
            level = tuple(f.reduceat(x, at, axis=0) for f, x in zip(how, level))
            self.levels.append(level)
        self.whole = [np.full(len(x[0]), k == 0) for k, x in enumerate(self.levels)]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def attempt(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        if a != b and self.similar(i, j):
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        """Each set that similarity connects to an earlier one, with the first it is connected to."""
        if not self.levels:
            for y in range(len(self.order)):
                for x in range(y - 1, -1, -1):
                    self.attempt(self.order[x], self.order[y])
        else:
            self.within(len(self.levels) - 1, 0)
        return [(i, root) for i in range(len(self.parent)) if (root := self.root(i)) != i]

    def item(self, level: int, node: int) -> int:
        return self.order[node * FANOUT**level]

    def children(self, level: int, node: int) -> range:
        return range(node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0])))

    def within(self, level: int, node: int) -> None:
        if level == 0:
            return
        own = self.children(level, node)
        for child in own:
            self.within(level - 1, child)
        self.between(level - 1, own, own)
        below = self.whole[level - 1]
        self.whole[level][node] = all(below[c] for c in own) and len({self.root(self.item(level - 1, c)) for c in own}) == 1

    def between(self, level: int, some: range, others: range) -> None:
        """Try the pairs of nodes that may hold similar sets, nearest first."""
        bits, excess, held, low, high = self.levels[level]
        a, b = slice(some.start, some.stop), slice(others.start, others.stop)
        common = np.bitwise_count(bits[a, None] & bits[None, b]).sum(axis=2, dtype=np.int64)
        room = common + np.minimum(excess[a, None], excess[None, b])
        possible = (room >= self.overlap * np.minimum(held[a, None], held[None, b])) & (high[a, None] >= self.ratio * low[None, b]) & (high[None, b] >= self.ratio * low[a, None])
        for x, y in zip(*(p.tolist() for p in np.nonzero(possible))):
            x, y = x + some.start, y + others.start
            if some == others and x >= y:
                continue
            i, j = self.item(level, x), self.item(level, y)
            if self.whole[level][x] and self.whole[level][y] and self.root(i) == self.root(j):
                continue
            if level:
                self.between(level - 1, self.children(level, x), self.children(level, y))
            else:
                self.attempt(i, j)
