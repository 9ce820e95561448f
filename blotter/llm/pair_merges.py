"""Byte-pair merges over many sequences at once, on flat numpy arrays.

The symbols of all sequences lie in one array. Each round looks up every
adjacent pair by binary search in the sorted pair keys and merges, in every
sequence at the same time, its pair of lowest rank.
"""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np

_NONE = np.iinfo(np.int32).max

# A sequence this long would need about as many rounds as it has symbols, so
# it is merged on its own with a priority queue instead.
LONG = 400


class PairTable:
    """Mergeable pairs of symbol ids with their rank and merged symbol."""

    def __init__(self, left, right, ranks, merged, n_symbols: int):
        keys = np.asarray(left, np.int64) * n_symbols + np.asarray(right, np.int64)
        order = np.argsort(keys)
        self.n_symbols = n_symbols
        self.keys = keys[order]
        self.ranks = np.asarray(ranks, np.int32)[order]
        self.merged = np.asarray(merged, np.int32)[order]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; a pair that never merges has the highest rank."""
        keys = left.astype(np.int64) * self.n_symbols + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE), self.merged[at]

    @cached_property
    def lookup(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))


def merge_all(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence until no pair is left; returns flat symbols and new lengths.

    Per round a sequence merges its leftmost pair of lowest rank, which is the
    order byte-pair encoders use, also where a merge opens up a better pair.
    """
    n = len(lengths)
    sequence = np.repeat(np.arange(n), lengths)
    done_symbols, done_sequence = [], []
    for i in np.flatnonzero(lengths > LONG):
        merged = _merge_long(symbols[sequence == i], table)
        done_symbols.append(merged)
        done_sequence.append(np.full(len(merged), i))
    short = lengths[sequence] <= LONG
    symbols, sequence = symbols[short].astype(np.int32), sequence[short]

    while len(symbols):
        ranks = np.full(len(symbols), _NONE, np.int32)
        found, merged = table.find(symbols[:-1], symbols[1:])
        np.copyto(ranks[:-1], found, where=sequence[:-1] == sequence[1:])
        starts = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
        best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(symbols)]))
        finished = best == _NONE
        done_symbols.append(symbols[finished])
        done_sequence.append(sequence[finished])
        at = np.flatnonzero((ranks == best) & ~finished)
        at = at[np.r_[True, sequence[at[1:]] != sequence[at[:-1]]]] if len(at) else at
        symbols[at] = merged[at]
        keep = ~finished
        keep[at + 1] = False
        symbols, sequence = symbols[keep], sequence[keep]

    if not done_symbols:
        return np.empty(0, np.int32), np.zeros(n, np.int64)
    sequence = np.concatenate(done_sequence)
    order = np.argsort(sequence, kind="stable")
    return np.concatenate(done_symbols).astype(np.int32)[order], np.bincount(sequence, minlength=n)


def _merge_long(symbols: np.ndarray, table: PairTable) -> np.ndarray:
    """The same merges for one long sequence, by a queue of pairs and a linked list."""
    ids = symbols.tolist()
    after = list(range(1, len(ids) + 1))
    before = list(range(-1, len(ids) - 1))
    queue: list[tuple[int, int, int, int]] = []

    def offer(i: int) -> None:
        j = after[i]
        if i >= 0 and j < len(ids):
            key = ids[i] * table.n_symbols + ids[j]
            if key in table.lookup:
                rank, merged = table.lookup[key]
                heapq.heappush(queue, (rank, i, key, merged))

    for i in range(len(ids) - 1):
        offer(i)
    while queue:
        _, i, key, merged = heapq.heappop(queue)
        j = after[i]
        if ids[i] < 0 or j >= len(ids) or ids[i] * table.n_symbols + ids[j] != key:
            continue  # one of the two was merged meanwhile
        ids[i], ids[j] = merged, -1
        after[i] = after[j]
        if after[i] < len(ids):
            before[after[i]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return np.array([x for x in ids if x >= 0], np.int32)
