"""Longest common extensions of positions in a sequence, by a difference cover.

Only positions in a cover of the residues modulo 31 have their suffixes sorted: 6 of 31.
For any two positions there is a step below 31 that takes both into the cover. So a query
compares those few elements, then looks up how far two sorted suffixes agree, which is the
least agreement of neighbours between them.
"""

from __future__ import annotations

import numpy as np

COVER = np.array([1, 5, 11, 24, 25, 27])
SPAN = 31
QUERIES = 1 << 19  # answered at once


def _steps() -> np.ndarray:
    """Step by (difference of two positions, first position), both modulo SPAN, that takes both into the cover."""
    steps = np.full((SPAN, SPAN), SPAN)
    for low in COVER:
        for high in COVER:
            start = np.arange(SPAN)
            at = (low - start) % SPAN
            steps[(high - low) % SPAN, start] = np.minimum(steps[(high - low) % SPAN, start], at)
    return steps


STEPS = _steps()
PLACE = np.full(SPAN, -1)
PLACE[COVER] = np.arange(len(COVER))


def agree(codes: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
    """How many elements from ``left`` on equal those from ``right`` on, compared one by one up to ``limit``.

    Without a limit the sequence must hold an element that ends every comparison.
    """
    same = np.zeros(len(left), dtype=np.int64)
    alive, k = np.arange(len(left)), 0
    while len(alive):
        if limit is not None:
            alive = alive[limit[alive] > k]
        alive = alive[codes[left[alive] + k] == codes[right[alive] + k]]
        k += 1
        same[alive] = k
    return same


class CommonPrefixes:
    """An index of ``codes``, small integers whose last element occurs nowhere else."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.concatenate((codes.astype(np.int64) + 1, np.zeros(2 * SPAN, dtype=np.int64)))
        at = (np.arange(0, len(codes), SPAN)[:, None] + COVER).ravel()
        self.at = at[at < len(codes)]
        levels = self._sort()
        order = np.empty(len(self.at), dtype=np.int64)
        order[levels[-1]] = np.arange(len(order))
        self.rank = levels[-1]
        self.least = [self._neighbours(order, levels)]
        while 2 ** len(self.least) <= len(order):
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _split(self, rank: np.ndarray, tied: np.ndarray, by: np.ndarray) -> np.ndarray:
        """Order the suffixes of equal rank by ``by`` (values for ``tied``); returns those still tied."""
        inner = np.lexsort((by, rank[tied]))
        order, by = tied[inner], by[inner]
        old, index = rank[order], np.arange(len(order))
        group = np.concatenate(([True], old[1:] != old[:-1]))
        part = group | np.concatenate(([True], by[1:] != by[:-1]))
        first = np.maximum.accumulate(np.where(part, index, 0))
        rank[order] = old + first - np.maximum.accumulate(np.where(group, index, 0))
        alone = part & np.concatenate((part[1:], [True]))
        return order[~alone]

    def _sort(self) -> list[np.ndarray]:
        """Ranks of the covered suffixes by their first SPAN elements, then by 2, 4, ... times as many.

        A rank is the number of smaller suffixes, so equal beginnings have equal ranks.
        """
        rank, tied = np.zeros(len(self.at), dtype=np.int64), np.arange(len(self.at))
        bits = int(self.codes.max()).bit_length()
        width = max(1, 63 // bits)
        for start in range(0, SPAN, width):
            if len(tied):
                packed = np.zeros(len(tied), dtype=np.int64)
                for k in range(start, min(start + width, SPAN)):
                    packed = (packed << bits) | self.codes[self.at[tied] + k]
                tied = self._split(rank, tied, packed)
        levels, ahead = [rank], len(COVER)
        while len(tied):
            rank, before = levels[-1].copy(), levels[-1]
            after = tied + ahead
            tied = self._split(rank, tied, np.where(after < len(before), before[np.minimum(after, len(before) - 1)], -1))
            levels.append(rank)
            ahead *= 2
        return levels

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Agreement of each sorted suffix with the one before it."""
        left, right = order[:-1].copy(), order[1:].copy()
        jumps = np.zeros(len(left), dtype=np.int64)
        for level in range(len(levels) - 1, -1, -1):
            rank, ahead = levels[level], len(COVER) << level
            inside = np.flatnonzero(np.maximum(left, right) < len(rank))
            same = inside[rank[left[inside]] == rank[right[inside]]]
            left[same] += ahead
            right[same] += ahead
            jumps[same] += SPAN << level
        return np.concatenate(([0], jumps + agree(self.codes, self.at[order[:-1]] + jumps, self.at[order[1:]] + jumps)))

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of different positions, how many elements agree from there on."""
        parts = [self._common(left[i : i + QUERIES], right[i : i + QUERIES]) for i in range(0, len(left), QUERIES)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        steps = STEPS[(right - left) % SPAN, left % SPAN]
        same = agree(self.codes, left, right, steps)
        far = np.flatnonzero(same == steps)
        slots = [(p // SPAN) * len(COVER) + PLACE[p % SPAN] for p in (left[far] + steps[far], right[far] + steps[far])]
        ranks = self.rank[slots[0]], self.rank[slots[1]]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            same[far[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - 2**k])
        return same
