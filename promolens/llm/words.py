"""Words and word windows of Arrow text columns, as arrays of 64-bit hashes.

Texts are cut where their UTF-8 bytes lie, so a batch costs a few array passes and
no Python object per word.  Every separator is an ASCII byte, which never occurs
inside a multi-byte character, so cutting bytes equals cutting characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but digits and letters.
PUNCTUATION = bytes(b for b in range(0x80)
                    if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))
#: Words above this length are hashed by blake2b: sums of powers agree for some pairs of
#: long regular words.
LONG_WORD = 32
#: Bytes hashed in one go, which takes about 40 times as much memory; a longer text is hashed alone.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of consecutive texts; those of text i lie at ``first[i]:first[i + 1]``."""

    text: np.ndarray    # the texts' UTF-8 bytes, one after the other
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    hash: np.ndarray    # one 64-bit hash per word, equal for equal words
    first: np.ndarray   # index of each text's first word, and the number of words


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= _STEP
    h ^= h >> np.uint64(29)
    h *= _BASE
    h ^= h >> np.uint64(32)
    return h


class Splitter:
    """Cuts texts at separator bytes and hashes the words, with A-Z lower-cased if ``fold``."""

    def __init__(self, separators: bytes, fold: bool = True):
        self.is_word = np.ones(256, bool)
        self.is_word[np.frombuffer(separators, np.uint8)] = False
        lower = np.arange(256)
        if fold:
            lower[0x41:0x5B] += 0x20
        self.lower = bytes(lower.astype(np.uint8))
        self.value = np.where(self.is_word, mix(lower.astype(np.uint64) + np.uint64(1)), np.uint64(0))
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            with np.errstate(over="ignore"):
                self.power = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)])
                self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, _INVERSE)])

    def slices(self, texts: pa.Array) -> Iterator[Words]:
        """The words of a batch of texts, in slices of bounded size; nulls have none."""
        data, offsets = utf8(texts)
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            to = min(max(to, at + 1), len(texts))
            yield self._words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            at = to

    def _words(self, text: np.ndarray, offsets: np.ndarray) -> Words:
        self._grow(len(text))
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = self.is_word[text]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cut = offsets[(offsets > 0) & (offsets < len(text))]   # texts also part words
        cut = cut[inside[cut] & inside[cut + 1]]
        begins[cut] = ends[cut] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        if len(start):
            h = np.add.reduceat(self.value[text] * self.power[:len(text)], start)
            h = mix(h * self.inverse[start])
            for i in np.flatnonzero(end - start > LONG_WORD).tolist():
                word = text[start[i]:end[i]].tobytes().translate(self.lower)
                h[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        else:
            h = np.zeros(0, np.uint64)
        return Words(text, start, end, h, np.searchsorted(start, offsets))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if offsets and len(texts) else np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n words, at the position of its first word."""
    count = max(0, len(words) - n + 1)
    h = np.full(count, n, np.uint64)
    for k in range(n):
        h = h * _STEP + words[k:k + count]
    return mix(h)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's set of n-word shingles, sorted; fewer words make one shingle of them all."""
    every = windows(words.hash, n)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(every[a:b - n + 1]))
        else:
            sets.append(windows(words.hash[a:b], b - a) if b > a else every[:0])
    return sets
