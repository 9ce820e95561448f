"""A run-compressed Burrows-Wheeler index of one bounded text.

The transform of repetitive text has few runs of equal letters, so the index
keeps one entry per run: its letter, its first row and where that row maps to,
plus the text positions of the run's two ends. Patterns are streamed backwards
against it, many at a time, which gives for each of their positions the length
of its longest match (the matching statistics) and a row where it occurs.
"""

from __future__ import annotations

import numpy as np

END = 0  # separates texts; letters are byte + 1
_PACK = 7  # letters of nine bits in one 64-bit number


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it differs from the one before within ``depth`` letters."""
    n = len(text)
    padded = np.r_[text.astype(np.int64), np.zeros(_PACK, np.int64)]
    key = np.zeros(n, np.int64)
    for i in range(_PACK):
        key = (key << 9) | padded[i : i + n]
    differs, known = np.zeros(n, bool), _PACK
    while True:
        order = np.argsort(key)
        new = np.r_[True, key[order[1:]] != key[order[:-1]]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if known >= depth and not differs.any():
            differs = new
        if new.all():
            return order, differs if known >= depth and differs.any() else new
        # Reach exactly ``depth`` once, so that classes of equal prefixes can be read off.
        step = known if known >= depth or 2 * known <= depth else depth - known
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:]
        key, known = rank * (n + 1) + following, known + step


class RunIndex:
    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, depth
        order, differs = suffix_array(text, depth)
        letters = text[order - 1]
        self.starts = np.flatnonzero(np.r_[True, letters[1:] != letters[:-1]])
        self.letters = letters[self.starts].astype(np.int64)
        ends = np.r_[self.starts[1:], len(text)] - 1
        self.start_at, self.end_at, self.ends = order[self.starts], order[ends], ends
        # Rows of equal letters keep their order, so a run maps to neighbouring rows.
        by_letter = np.argsort(self.letters, kind="stable")
        sizes = ends - self.starts + 1
        self.maps_to = np.empty(len(self.starts), np.int64)
        self.maps_to[by_letter] = np.cumsum(sizes[by_letter]) - sizes[by_letter]
        self._letter_runs = self.letters[by_letter] * len(self.starts) + by_letter
        self._by_letter = by_letter
        # The earliest text position of every class of suffixes that agree in ``depth`` letters.
        self.classes = np.flatnonzero(differs)
        self.earliest = np.minimum.reduceat(order, self.classes)

    def first_occurrence(self, rows: np.ndarray) -> np.ndarray:
        return self.earliest[np.searchsorted(self.classes, rows, "right") - 1]

    def _common(self, at: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Letters that the text at ``at`` has in common with each pattern tail."""
        reach = np.minimum(at[:, None] + np.arange(tails.shape[1]), len(self.text) - 1)
        same = (self.text[reach] == tails) & (tails != END)
        return np.where(same.all(axis=1), tails.shape[1], np.argmin(same, axis=1))

    def match(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of patterns, one per row, right-aligned and padded with ``END`` on the left.

        Returns the match length (exact up to ``depth``) and an occurrence's row
        for every pattern position.
        """
        n, width = patterns.shape
        lengths, rows = np.zeros((n, width), np.int32), np.zeros((n, width), np.int64)
        row, length = np.zeros(n, np.int64), np.zeros(n, np.int64)
        tails = np.c_[patterns, np.zeros((n, self.depth), patterns.dtype)]
        for i in range(width - 1, -1, -1):
            letter = patterns[:, i].astype(np.int64)
            run = np.searchsorted(self.starts, row, "right") - 1
            jump = np.flatnonzero((self.letters[run] != letter) & (letter != END))
            if len(jump):
                # Continue from the nearer end of the neighbouring runs of the letter.
                key = letter[jump] * len(self.starts) + run[jump]
                below = np.searchsorted(self._letter_runs, key)
                tail = tails[jump, i + 1 : i + 1 + self.depth]
                best = np.full(len(jump), -1)
                for k, ends, samples in ((below - 1, self.ends, self.end_at), (below, self.starts, self.start_at)):
                    k_safe = np.clip(k, 0, len(self._letter_runs) - 1)
                    target = self._by_letter[k_safe]
                    common = np.where(
                        (k == k_safe) & (self.letters[target] == letter[jump]), self._common(samples[target], tail), -1
                    )
                    better = common > best
                    row[jump[better]], run[jump[better]] = ends[target[better]], target[better]
                    best = np.maximum(best, common)
                length[jump] = np.minimum(length[jump], best)  # -1: the letter occurs nowhere
            row = np.where(length >= 0, self.maps_to[run] + row - self.starts[run], 0)
            length = np.where(letter == END, 0, length + 1)
            lengths[:, i], rows[:, i] = length, row
        return lengths, rows
