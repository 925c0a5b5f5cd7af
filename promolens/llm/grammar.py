"""Re-Pair grammar compression of token ids.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and again.
The result is the shorter symbol sequence plus one rule per new symbol, which names its
two parts.  Each rule's expansion length tells where any token lies without decoding
what comes before it.
"""

from __future__ import annotations

import numpy as np

#: Passes over a block, and the fewest occurrences that make a pair worth a rule.
ROUNDS, LEAST = 4, 6
_NONE = np.uint16(0xFFFF)


class Grammar:
    """Rules of one block: symbol ``base + i`` stands for ``left[i], right[i]``."""

    def __init__(self, base: int, left: np.ndarray, right: np.ndarray):
        self.base, self.left, self.right = base, left, right
        lengths, texts = [], []
        for a, b in zip(left.tolist(), right.tolist()):
            text = [*(texts[a - base] if a >= base else (a,)), *(texts[b - base] if b >= base else (b,))]
            texts.append(text)
            lengths.append(len(text))
        self.length = np.array(lengths, np.int64)
        self._flat = np.array([x for text in texts for x in text], np.uint32)
        self._start = np.cumsum(self.length) - self.length

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens that each symbol stands for."""
        out = np.ones(len(symbols), np.int64)
        rule = symbols >= self.base
        out[rule] = self.length[symbols[rule].astype(np.int64) - self.base]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The token ids of a symbol sequence."""
        n = self.lengths(symbols)
        first = np.cumsum(n) - n
        out = np.empty(int(n.sum()), np.uint32)
        rule = symbols >= self.base
        out[first[~rule]] = symbols[~rule]
        start = self._start[symbols[rule].astype(np.int64) - self.base]
        count = n[rule]
        within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        out[np.repeat(first[rule], count) + within] = self._flat[np.repeat(start, count) + within]
        return out

    def tokens(self, symbols: np.ndarray, first: int, last: int) -> np.ndarray:
        """Tokens ``first:last`` of a sequence, expanding only the symbols that hold them."""
        ends = np.cumsum(self.lengths(symbols))
        a = int(np.searchsorted(ends, first, "right"))
        b = min(int(np.searchsorted(ends, last, "left")) + 1, len(symbols))
        before = int(ends[a - 1]) if a else 0
        return self.expand(symbols[a:b])[first - before:last - before]


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, ends, left, right) for token ids below ``vocabulary``.

    ``ends`` holds the index after each document's last token; no symbol spans two
    documents.  Symbols take 16 bits where the vocabulary leaves room for rules.
    """
    narrow = vocabulary < 60_000
    symbols = ids.astype(np.uint16 if narrow else np.uint32)
    pair_type, shift = (np.uint32, 16) if narrow else (np.uint64, 32)
    room = (1 << shift) - 1 - vocabulary
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    left, right = [], []
    rules = 0
    for done in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1].astype(pair_type) << pair_type(shift)) | symbols[1:]
        ordered = np.sort(pairs[~last[:-1]])
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
        counts = np.diff(np.r_[starts, len(ordered)])
        often = np.flatnonzero(counts >= LEAST)
        quota = min(room - rules, 1 << 14) // (ROUNDS - done)
        often = often[np.argsort(-counts[often], kind="stable")[:quota]]
        if not len(often):
            break
        chosen = ordered[starts[often]]           # most frequent first
        rank = _ranks(pairs, chosen)
        rank[last[:-1]] = _NONE
        take = _apart(rank)
        ranks = rank[take]
        used = np.bincount(ranks, minlength=len(chosen)) > 0
        new = (np.cumsum(used) - 1)[ranks]
        used = np.flatnonzero(used)
        left.append(chosen[used] >> pair_type(shift))
        right.append(chosen[used] & pair_type((1 << shift) - 1))
        keep = np.ones(len(symbols), bool)
        keep[take + 1] = False
        symbols[take] = (new + vocabulary + rules).astype(symbols.dtype)
        last[take] = last[take + 1]
        symbols, last = symbols[keep], last[keep]
        rules += len(used)
    joined = lambda parts: np.concatenate(parts).astype(np.uint32) if parts else np.zeros(0, np.uint32)
    after = np.flatnonzero(last) + 1
    filled = np.diff(np.r_[0, ends]) > 0
    new_ends = np.r_[0, after][np.cumsum(filled)]
    return symbols, new_ends, joined(left), joined(right)


def _ranks(pairs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Each pair's index in ``chosen``, by one look into a hash table; _NONE if it isn't there.

    Where two chosen pairs share a slot, the earlier one has it and the other waits for
    the next pass.
    """
    bits = 18
    width = pairs.dtype.itemsize * 8
    factor = pairs.dtype.type(0x9E3779B1 if width == 32 else 0x9E3779B97F4A7C15)
    slot = lambda p: (p * factor) >> pairs.dtype.type(width - bits)
    table = np.zeros(1 << bits, np.uint16)
    table[slot(chosen)[::-1]] = np.arange(len(chosen) - 1, -1, -1)
    rank = np.take(table, slot(pairs))
    same = np.take(chosen, rank) == pairs
    return np.where(same, rank, _NONE)


def _apart(rank: np.ndarray) -> np.ndarray:
    """Positions of pairs to replace: none overlap, and frequent pairs go first."""
    ok = rank != _NONE
    ok[1:] &= rank[1:] <= rank[:-1]
    ok[:-1] &= rank[:-1] <= rank[1:]
    take = np.flatnonzero(ok)
    # Neighbours that are both left have equal rank: a run of one token, of which every second counts.
    head = np.r_[True, np.diff(take) > 1]
    if not head.all():
        at = np.arange(len(take))
        take = take[(at - np.maximum.accumulate(np.where(head, at, 0))) % 2 == 0]
    return take
