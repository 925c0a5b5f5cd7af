"""A run-compressed Burrows-Wheeler index of passages, and their matching statistics.

In suffix order, neighbours that follow equal bytes stay neighbours one byte earlier, with
a match longer by one.  So matches are only measured where a run of the transform ends;
every other position's longest match follows by counting down from such a run end.
"""

from __future__ import annotations

import numpy as np

#: Bytes that the first sort compares; nine bits each, as 0 ends a passage.
FIRST = 7


class RunIndex:
    """Index of byte strings; a match never runs past the end of a passage.

    ``runs`` and ``letters`` are the run-compressed transform: where each run begins in
    suffix order, and the byte (plus one; 0 at the start of a passage) it repeats.
    ``head`` and ``tail`` sample the text position at each run's begin and at the end of the
    run before it; ``shared`` is the length of their common prefix.
    """

    def __init__(self, passages: list[bytes]):
        sizes = np.array([len(p) + 1 for p in passages], np.int64)
        self.first = np.r_[0, np.cumsum(sizes)]
        size = int(self.first[-1])
        codes = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.int64) + 1
        codes[self.first[1:] - 1] = 0
        left = np.repeat(self.first[1:] - 1, sizes) - np.arange(size)   # bytes up to the passage's end
        order, ranks = self._sorted(codes, left)
        before = np.r_[0, codes[:-1]][order]
        self.runs = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
        self.letters = before[self.runs]
        self.head, self.tail = order[self.runs], order[self.runs - 1]
        self.shared = self._common(ranks, codes, left)

    @staticmethod
    def _sorted(codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Positions in suffix order, and ranks by the first 7, 14, 28, ... bytes.

        Each step doubles the compared length and sorts only what is still tied.
        Suffixes equal up to their passage's end keep the order of the text.
        """
        size = len(codes)
        key = np.zeros(size, np.int64)
        padded = np.r_[codes, np.zeros(FIRST, np.int64)]
        for k in range(FIRST):
            key = (key << 9) | np.where(left > k, padded[k:k + size], 0)
        order = np.argsort(key)
        rank = np.empty(size, np.int64)
        slots, found, ranks, length = np.arange(size), key[order], [], FIRST
        while True:
            begins = np.r_[True, (found[1:] != found[:-1])]
            group = slots[np.maximum.accumulate(np.where(begins, np.arange(len(slots)), 0))]
            rank[order[slots]] = group
            ranks.append((length, rank.astype(np.int32)))
            tied = ~begins | ~np.r_[begins[1:], True]
            slots = slots[tied]
            at = order[slots]
            going_on = left[at] >= length
            if not going_on.any():
                order[slots] = at[np.argsort((rank[at] << 32) | at)]
                return order, ranks
            key = (rank[at] << 32) | np.where(going_on, rank[np.minimum(at + length, size - 1)] + 1, 0)
            turn = np.argsort(key)
            order[slots], found = at[turn], key[turn]
            length *= 2

    def _common(self, ranks: list[tuple[int, np.ndarray]], codes: np.ndarray, left: np.ndarray) -> np.ndarray:
        most, end = np.minimum(left[self.head], left[self.tail]), len(codes) - 1
        shared = np.zeros(len(self.head), np.int64)
        for length, rank in reversed(ranks):
            same = rank[np.minimum(self.head + shared, end)] == rank[np.minimum(self.tail + shared, end)]
            shared += np.where(same, length, 0)
        for _ in range(FIRST - 1):
            same = codes[np.minimum(self.head + shared, end)] == codes[np.minimum(self.tail + shared, end)]
            shared += same & (shared < most)
        return np.minimum(shared, most)

    def matching_statistics(self) -> np.ndarray:
        """At each text position, the length of the longest string that also starts elsewhere."""
        size = int(self.first[-1])
        reach = np.zeros(size, np.int64)
        reach[self.head] = self.head + self.shared
        reach[self.tail] = np.maximum(reach[self.tail], self.tail + self.shared)
        return np.maximum(np.maximum.accumulate(reach) - np.arange(size), 0)

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, start, end) of what strings of ``length`` bytes with another start cover.

        Each row covers the strings that start at neighbouring positions; rows may overlap.
        """
        long = np.r_[False, self.matching_statistics() >= length, False]
        start = np.flatnonzero(long[1:] & ~long[:-1])
        end = np.flatnonzero(long[:-1] & ~long[1:]) - 1 + length
        passage = np.searchsorted(self.first, start, "right") - 1
        return passage, start - self.first[passage], end - self.first[passage]
