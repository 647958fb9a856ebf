"""Passages inside texts, with edits: plain bytes, shared 8-grams and banded alignment.

Texts are compared without letter case, blanks and ASCII punctuation.
"""

from __future__ import annotations

import string
from bisect import bisect
from operator import itemgetter

import numpy as np

GRAM = 8  # bytes; a gram fits a 64-bit number
DROPPED = (string.punctuation + string.whitespace).encode() + bytes(range(32))
FAR = 1 << 30


def plain(text: bytes) -> bytes:
    return text.decode("utf-8", "replace").lower().encode().translate(None, DROPPED)


def characters(text: str) -> np.ndarray:
    """For every byte of the plain form, the character of the text it comes from."""
    sizes = [len(c.lower().encode("utf-8", "replace").translate(None, DROPPED)) for c in text]
    return np.repeat(np.arange(len(text)), sizes)


def grams(data: bytes) -> np.ndarray:
    """The 8-gram at every place, as a number."""
    count = max(0, len(data) - GRAM + 1)
    found = np.empty(count, np.uint64)
    for shift in range(min(GRAM, count)):
        part = found[shift::GRAM]
        part[:] = np.frombuffer(data, "<u8", len(part), shift)
    return found


class GramIndex:
    """An inverted index from 8-grams to (passage, place)."""

    def __init__(self, entries: list[tuple[np.ndarray, np.ndarray]]):
        """For each passage the grams to index and their places."""
        values = np.concatenate([entry[0] for entry in entries]) if entries else np.empty(0, np.uint64)
        passages = np.repeat(np.arange(len(entries)), [len(entry[0]) for entry in entries])
        places = np.concatenate([entry[1] for entry in entries]) if entries else np.empty(0, np.int64)
        order = np.argsort(values, kind="stable")
        self.passages, self.places = passages[order], places[order]
        self.values, self.starts, self.counts = np.unique(values[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._slot(self.values)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def hits(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every agreement: place among the values, passage, place in the passage."""
        at = np.flatnonzero(self.seen[self._slot(values)])
        if not len(at) or not len(self.values):
            return (np.empty(0, np.int64),) * 3
        found = np.minimum(np.searchsorted(self.values, values[at]), len(self.values) - 1)
        same = self.values[found] == values[at]
        at, found = at[same], found[same]
        counts = self.counts[found]
        entries = np.repeat(self.starts[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(at, counts), self.passages[entries], self.places[entries]


def _ending(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a stretch of text, and where that ends.

    Stretches start anywhere; only ``width`` diagonals from ``first`` on count.
    """
    steps = np.arange(width)
    padded = np.full(len(passage) + width + 1, 256, np.int16)
    low, high = max(0, first), max(0, min(len(text), first + len(padded)))
    padded[low - first:low - first + max(0, high - low)] = text[low:high]
    inside = first + np.arange(len(padded))
    outside = (inside < 0) | (inside > len(text))
    cost = np.where(outside[:width], FAR, 0)
    for row, byte in enumerate(passage, start=1):
        skipped = np.append(cost[1:], FAR) + 1
        cost = np.minimum(cost + (padded[row - 1:row - 1 + width] != byte), skipped)
        cost = np.minimum.accumulate(cost - steps) + steps
        cost[outside[row:row + width]] = FAR
    best = int(cost.argmin())
    return int(cost[best]), first + len(passage) + best


def align(passage: bytes, text: bytes, first: int, width: int) -> tuple[int, int, int]:
    """Banded alignment of a whole passage; returns edits, start and end in the text."""
    exact = text.find(passage, max(0, first), max(0, first + width + len(passage)))
    if exact >= 0:
        return 0, exact, exact + len(passage)
    a, b = np.frombuffer(passage, np.uint8), np.frombuffer(text, np.uint8)
    edits, end = _ending(a, b, first, width)
    if edits >= FAR // 2:
        return FAR, 0, 0
    # Backwards from the end, the fewest edits show the start.
    _, back = _ending(a[::-1], b[max(0, first):end][::-1], -edits, 2 * edits + 1)
    return edits, max(max(0, first), end - back), end


def apart(matches: list[tuple]) -> list[tuple]:
    """Of (edits, passage, start, end) rows for one text, the best of those that overlap."""
    kept: dict[int, list[tuple]] = {}  # by passage, in the order of the text
    for match in sorted(set(matches)):
        others = kept.setdefault(match[1], [])
        at = bisect(others, match[2], key=itemgetter(2))
        if (not at or others[at - 1][3] <= match[2]) and (at == len(others) or match[3] <= others[at][2]):
            others.insert(at, match)
    return [match for group in kept.values() for match in group]
