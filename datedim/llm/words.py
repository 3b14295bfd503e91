"""Splitting texts into the words a tokenizer file works on, and remembering what words encode to.

Texts repeat their words, so a word is encoded once and then found by its key. The memory
of words is bounded: it starts afresh when it is full, and only costs time then.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from datedim.llm.characters import (
    LETTER, NUMBER, SPACE, SpanHasher, character_classes, code_points, gather_runs, lower_case,
)

#: Endings that both split rules separate from the word before them.
_ENDINGS_1, _ENDINGS_2 = "stmd", ("re", "ve", "ll")


@dataclass(frozen=True)
class TokenizerFile:
    """What a byte-pair tokenizer's JSON file says, apart from its library."""

    vocabulary: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[str, int]
    word_end: str
    #: True: words keep the space before them. False: white space is dropped, text is lower-cased.
    keeps_space: bool

    @classmethod
    def parse(cls, content: str) -> TokenizerFile:
        spec = json.loads(content)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        normalizer = json.dumps(spec["normalizer"])
        keeps_space = spec["pre_tokenizer"]["type"] == "ByteLevel"
        if keeps_space != (spec["normalizer"] is None) or not (keeps_space or "Lowercase" in normalizer):
            raise ValueError("only byte-level files, with or without word ends, are supported")
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]},
                   model.get("end_of_word_suffix") or "", keeps_space)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = byte_letters()
_TO_LETTERS = {b: c for b, c in BYTE_LETTERS.items()}


def symbols(word: str, word_end: str = "") -> list[str]:
    """The vocabulary symbols a word starts from, one for each of its bytes."""
    out = list(word.encode("utf-8").decode("latin-1").translate(_TO_LETTERS))
    if word_end and out:
        out[-1] += word_end
    return out


@lru_cache(maxsize=1)
def _library_tables() -> tuple[np.ndarray, np.ndarray]:
    """Character classes and lower case, with the tokenizers library's view of characters
    that are newer than Python's Unicode data."""
    from tokenizers import Regex, normalizers, pre_tokenizers

    table, lower = character_classes().copy(), lower_case().copy()
    newer = [i for i in range(0x40000) if unicodedata.category(chr(i)) == "Cn"]
    chars = "".join(map(chr, newer))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        runs = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(chars)
        for _, (begin, end) in runs:
            table[newer[begin:end]] = kind
    low = normalizers.Lowercase().normalize_str(chars)
    if len(low) == len(chars):
        lower[newer] = np.frombuffer(low.encode("utf-32-le"), np.uint32)
    return table, lower


def _segments(texts: list[str], specials: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts cut around special strings; each part's text number, and whether it is a special string."""
    specials = list(specials)
    if not any(s in t for s in specials for t in texts):
        return texts, np.arange(len(texts)), np.zeros(len(texts), bool)
    cut = re.compile("(" + "|".join(map(re.escape, specials)) + ")")
    parts, owner, special = [], [], []
    for i, text in enumerate(texts):
        for k, part in enumerate(cut.split(text)):
            if part:
                parts.append(part)
                owner.append(i)
                special.append(k % 2 == 1)
    return parts, np.array(owner, np.int64), np.array(special, bool)


def _word_starts(points: np.ndarray, bounds: np.ndarray, keeps_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether a word starts at each code point, and the class of each."""
    n = len(points)
    kind = _library_tables()[0][points]
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    first = first[:n]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    if keeps_space:
        # The last white space before a word leaves its run; a plain space joins the word.
        after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:]) + 1
        start[after - 1] = True
        start[after] = points[after - 1] != 0x20
    else:
        start |= kind == NUMBER
    quotes = np.flatnonzero((points == 0x27) & start)
    if len(quotes):
        padded = np.concatenate([points, np.zeros(3, np.uint32)])
        whole = np.concatenate([first, np.ones(3, bool)])
        one = np.isin(padded[quotes + 1], [ord(c) for c in _ENDINGS_1]) & ~whole[quotes + 1]
        two = np.zeros(len(quotes), bool)
        for a, b in _ENDINGS_2:
            two |= (padded[quotes + 1] == ord(a)) & (padded[quotes + 2] == ord(b))
        two &= ~whole[quotes + 1] & ~whole[quotes + 2]
        start = np.concatenate([start, np.ones(3, bool)])
        kinds = np.concatenate([kind, np.full(3, SPACE, np.uint8)])
        for at, size in ((quotes[one], 1), (quotes[two], 2)):
            start[at + 1] = False
            rest = at + 1 + size
            start[rest[kinds[rest] == LETTER]] = True
        start = start[:n]
    return start, kind


class Words:
    """The words of a batch of texts: the text each belongs to, its key and its place."""

    def __init__(self, texts: list[str], file: TokenizerFile):
        parts, owner, special = _segments(texts, file.specials)
        if not file.keeps_space:
            parts = [p if s or p.isascii() else unicodedata.normalize("NFC", p).replace("İ", "i̇")
                     for p, s in zip(parts, special, strict=True)]
        points, bounds = code_points(parts)
        if not file.keeps_space:
            points = _library_tables()[1][points]
        start, kind = _word_starts(points, bounds, file.keeps_space)
        for i in np.flatnonzero(special):
            start[bounds[i] + 1:bounds[i + 1]] = False
        begin = np.flatnonzero(start)
        end = np.append(begin[1:], len(points))
        if not file.keeps_space:
            word = kind[begin] != SPACE
            begin, end = begin[word], end[word]
        self._points, self.begin, self.end = points, begin, end
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        self.owner = owner[filled[np.searchsorted(bounds[filled], begin, "right") - 1]] if len(begin) else begin
        self.keys = SpanHasher(points).keys(begin, end)
        # Length and both end characters, to tell apart words whose keys might agree by chance.
        self.tags = ((end - begin) << 42) | (points[begin].astype(np.int64) << 21) | points[end - 1]

    def text(self, i: int) -> str:
        return self._points[self.begin[i]:self.end[i]].tobytes().decode("utf-32-le")


class WordMemory:
    """What words encode to: for each a number of tokens and, if kept, the token ids.

    ``encode`` takes a list of new words and returns each one's ids, or only their number
    where ``ids`` is False.
    """

    def __init__(self, encode: Callable[[list[str]], list], ids: bool = True, slots: int = 1 << 20):
        self._encode, self._ids, self._slots = encode, ids, slots
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros((2, self._slots), np.uint64)
        self._tags = np.full((2, self._slots), -1, np.int64)
        self._rows = np.zeros((2, self._slots), np.int32)
        self.counts = np.zeros(1 << 12, np.int32)
        self.starts = np.zeros(1 << 12, np.int64)
        self.pool = np.zeros(1 << 14, np.int32)
        self._used = self._pooled = 0

    @staticmethod
    def _grown(array: np.ndarray, size: int) -> np.ndarray:
        if size <= len(array):
            return array
        return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])

    def _add(self, found: list) -> np.ndarray:
        n = len(found)
        rows = np.arange(self._used, self._used + n)
        counts = np.fromiter(found if not self._ids else map(len, found), np.int32, n)
        self.counts = self._grown(self.counts, self._used + n)
        self.counts[rows] = counts
        if self._ids:
            self.starts = self._grown(self.starts, self._used + n)
            self.starts[rows] = self._pooled + np.cumsum(counts) - counts
            size = int(counts.sum())
            self.pool = self._grown(self.pool, self._pooled + size)
            self.pool[self._pooled:self._pooled + size] = np.fromiter((i for ids in found for i in ids), np.int32, size)
            self._pooled += size
        self._used += n
        return rows

    def rows(self, words: Words) -> np.ndarray:
        """The row of every word in ``counts`` and ``starts``; valid until the next call."""
        if self._used > self._slots:
            self._forget()
        keys, tags = words.keys, words.tags
        places = [(keys & np.uint64(self._slots - 1)).astype(np.int64),
                  ((keys >> np.uint64(32)) & np.uint64(self._slots - 1)).astype(np.int64)]
        out = np.full(len(keys), -1, np.int64)
        missing = np.arange(len(keys))
        for way, place in enumerate(places):
            at = place[missing]
            hit = (self._keys[way, at] == keys[missing]) & (self._tags[way, at] == tags[missing])
            out[missing[hit]] = self._rows[way, at[hit]]
            missing = missing[~hit]
        if len(missing):
            _, first, which = np.unique(keys[missing] ^ tags[missing].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                                        return_index=True, return_inverse=True)
            new = missing[first]
            rows = self._add(self._encode([words.text(i) for i in new]))
            out[missing] = rows[which]
            taken = self._tags[0, places[0][new]] >= 0
            for way, some in ((0, ~taken), (1, taken)):
                at = places[way][new[some]]
                self._rows[way, at] = rows[some]
                self._keys[way, at] = keys[new[some]]
                self._tags[way, at] = tags[new[some]]
        return out

    def token_ids(self, rows: np.ndarray) -> np.ndarray:
        """The ids of all words given by ``rows``, one after the other."""
        return self.pool[gather_runs(self.starts[rows], self.counts[rows])]


def tokens_per_text(words: Words, counts: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(words.owner, weights=counts, minlength=texts).astype(np.int64)
