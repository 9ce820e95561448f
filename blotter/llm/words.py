"""Splitting texts into words and remembering the token ids of words seen before.

Natural text repeats its words, so a tokenizer only has to work on the words
that a Python worker has not met yet; all others are copied from one flat
array of ids.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np

# Texts are taken in slices of about this many characters, and the memory of
# words is emptied once it holds more than this many, so that neither long texts nor long runs
# need more memory.
SLICE = 1 << 20
MAX_WORDS = 600_000

# Where a space starts a new word for tokenizers that join one space to the
# word after it: between two characters that are no white space.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# Begins with a plain space, which the search for it can jump to.
_DOUBLE = re.compile(r" (?:\s|(?<=\s ))")


def parted(before: str, after: str) -> bool:
    """Whether a space between two neighbouring words parts them."""
    if after[:1] == " " and "!" <= after[1:2] <= "~" and "!" <= before[-1:] <= "~":
        return True
    return bool(BEFORE_SPACE.search(before[-1:] + after[:2]))


def split_words(text: str) -> list[str]:
    """``text`` cut before its spaces; runs of white space stay in one piece."""
    if "\0" in text or _DOUBLE.search(text):
        return BEFORE_SPACE.split(text)
    return text.replace(" ", "\0 ").split("\0")


def slices(text: str, boundary: re.Pattern, size: int = SLICE) -> Iterator[str]:
    """A long text in parts that end at a word boundary."""
    start = 0
    while len(text) - start > size:
        cut = boundary.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class WordIds:
    """Token ids of texts, encoding each distinct word once.

    ``encode`` takes a list of words and returns their ids in one flat array,
    and how many ids each word has.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        split: Callable[[str], list[str]] = split_words,
        boundary: re.Pattern = BEFORE_SPACE,
    ):
        self._encode = encode
        self._split = split
        self._boundary = boundary
        self.forget()

    def forget(self) -> None:
        """Free the memory of words, as at the end of a task."""
        # A word met for the first time gets the next number.
        self._slots: defaultdict[str, int] = defaultdict()
        self._slots.default_factory = self._slots.__len__
        self._ids = np.empty(0, np.int32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)

    def _slots_of(self, words: list[str]) -> np.ndarray:
        if len(self._slots) > MAX_WORDS:
            self.forget()
        known = len(self._slots)
        slots = np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))
        fresh = list(islice(reversed(self._slots), len(self._slots) - known))[::-1]
        if fresh:
            ids, lengths = self._encode(fresh)
            self._starts = np.r_[self._starts, len(self._ids) + np.cumsum(lengths) - lengths]
            self._lengths = np.r_[self._lengths, lengths]
            self._ids = np.r_[self._ids, ids]
        return slots

    def _batches(self, texts: list[str]) -> Iterator[tuple[list[int], list[list[str]]]]:
        """Words of several short texts, or of one slice of a long one, with the texts' numbers."""
        numbers, words, size = [], [], 0
        for number, text in enumerate(texts):
            for part in slices(text, self._boundary) if len(text) > SLICE else (text,):
                numbers.append(number)
                words.append(self._split(part))
                size += len(part)
                if size >= SLICE:
                    yield numbers, words
                    numbers, words, size = [], [], 0
        if words:
            yield numbers, words

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        total = np.zeros(len(texts), np.int64)
        for numbers, words in self._batches(texts):
            slots = self._slots_of(list(chain.from_iterable(words)))
            owner = np.repeat(numbers, [len(w) for w in words])
            total += np.bincount(owner, self._lengths[slots], len(texts)).astype(np.int64)
        return total

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one flat array, and the number of ids of each text."""
        total, parts = np.zeros(len(texts), np.int64), [np.empty(0, np.int32)]
        for numbers, words in self._batches(texts):
            slots = self._slots_of(list(chain.from_iterable(words)))
            lengths = self._lengths[slots]
            owner = np.repeat(numbers, [len(w) for w in words])
            total += np.bincount(owner, lengths, len(texts)).astype(np.int64)
            # Position inside the word plus the word's start in the flat array.
            inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            parts.append(self._ids[np.repeat(self._starts[slots], lengths) + inside])
        return np.concatenate(parts), total
