"""Texts as arrays of code points: character classes, lower case, and 64-bit keys of spans.

A batch of texts becomes one array, so that splitting and hashing run in numpy instead
of a Python loop over words.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import xxhash

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

#: An odd multiplier and its inverse modulo 2**64: spans are hashed as polynomials in it.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
LONG_SPAN = 128


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE (Unicode white space) or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return table


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """The lower-case code point of every code point whose lower case is a single one."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for i in range(0x1F000):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points in one array, and where each text starts (with the end appended)."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)), out=bounds[1:])
    return points, bounds


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(20, (n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


class SpanHasher:
    """Gives 64-bit keys to spans ``values[start:end]``; equal spans get equal keys.

    Polynomials modulo 2**64 agree on some regular patterns of a thousand values, so longer
    spans are hashed one by one.
    """

    def __init__(self, values: np.ndarray):
        self._values = values
        coded = (values.astype(np.uint64) + np.uint64(0x51ED27)) * np.uint64(0xC2B2AE3D27D4EB4F)
        coded ^= coded >> np.uint64(29)
        coded *= _powers_of(_BASE, len(values))
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(coded, out=self._total[1:])

    def keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys = (self._total[ends] - self._total[starts]) * _powers_of(_INVERSE, len(self._total))[starts]
        keys = mix(keys + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
            keys[i] = xxhash.xxh3_64_intdigest(self._values[starts[i]:ends[i]].tobytes())
        return keys


def batches_by_size(texts: list[str] | list[int], most: int = 1 << 20):
    """Slices of ``texts``, or of their sizes, that come to about ``most`` each, so that work arrays stay small."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += text if isinstance(text, int) else len(text)
        if size >= most:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)
