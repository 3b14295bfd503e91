"""Language identification with bit-sliced Bloom filters of character n-grams.

There is one filter per language, stored side by side: each row of the table is a mask with
a bit for every language. Looking up an n-gram takes a few rows and a logical and, which
leaves the languages that contain it. A text's language is the one that contains the most
of its n-grams, after taking off the hits that a filter as full as it is gives by chance.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datedim.llm.characters import LETTER, batches_by_size, character_classes, code_points, lower_case, mix
from datedim.llm.frames import fit_in_one_task, labelled_sample, map_texts, text_rows
from datedim.llm.workers import remembered

#: Characters in an n-gram; n-gram codes and rows of the filters (powers of two); rows per n-gram.
GRAM, CODES, ROWS, LOOKUPS = 4, 1 << 21, 1 << 20, 2
#: A language contains an n-gram that is at least this share as frequent in it as in any other.
CONTAINED = 0.1
#: How many standard deviations above chance a text's hits must lie for it to count as in a language.
ABOVE_CHANCE = 4
UNKNOWN = "und"


def gram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of all n-grams that begin with a letter or before one, each one's text, and each text's letters.

    Texts are lower-cased, and everything but letters counts as a space.
    """
    points, bounds = code_points([f" {t}{' ' * (GRAM - 1)}" for t in texts])
    letter = character_classes()[points] == LETTER
    plain = np.where(letter, lower_case()[points], np.uint32(32)).astype(np.uint64)
    n = len(points) - GRAM + 1
    code = np.zeros(max(n, 0), np.uint64)
    for i in range(GRAM):
        code = code * np.uint64(0x9E3779B97F4A7C15) + plain[i:i + n]
    used = letter[:n] | letter[1:n + 1] if n > 0 else letter[:0]
    used = np.flatnonzero(used)
    owner = np.searchsorted(bounds, used, "right") - 1
    letters = np.add.reduceat(letter, bounds[:-1], dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
    return (mix(code[used]) & np.uint64(CODES - 1)).astype(np.int64), owner, letters


def _places(codes: np.ndarray) -> list[np.ndarray]:
    scrambled = mix(codes.astype(np.uint64) + np.uint64(1))
    return [(scrambled >> np.uint64(20 * i) & np.uint64(ROWS - 1)).astype(np.int64) for i in range(LOOKUPS)]


def _bit(masks: np.ndarray, language: int) -> np.ndarray:
    """Whether each place's masks, one row for every 64 languages, hold the language."""
    return (masks[language // 64] >> np.uint64(language % 64) & np.uint64(1)).astype(bool)


def _add(counts: tuple[np.ndarray, np.ndarray] | None, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes so far and how often each occurred, with ``codes`` counted as well."""
    new, n = np.unique(codes, return_counts=True)
    if counts is None:
        return new, n
    merged, place = np.unique(np.concatenate([counts[0], new]), return_inverse=True)
    return merged, np.bincount(place, weights=np.concatenate([counts[1], n]), minlength=len(merged)).astype(np.int64)


class LanguageFilters:
    """The languages' filters, 64 to a mask, and how full each is."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table
        full = np.array([np.count_nonzero(_bit(table, i)) / ROWS for i in range(len(languages))])
        self.by_chance = np.minimum(full**LOOKUPS, 0.99)
        #: The share of foreign n-grams that hit: by chance, or as their code is that of one the filter contains.
        self.foreign_hits = np.minimum(self.by_chance - np.log1p(-np.minimum(full, 0.99)) * ROWS / LOOKUPS / CODES, 0.99)

    @classmethod
    def learn(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageFilters:
        """Build the filters from the n-gram codes in each language's texts and how often each occurs."""
        languages = sorted(counts)
        highest = np.zeros(CODES)
        for codes, n in counts.values():
            highest[codes] = np.maximum(highest[codes], n / max(1, n.sum()))
        table = np.zeros((-(-len(languages) // 64), ROWS), np.uint64)
        for i, language in enumerate(languages):
            codes, n = counts[language]
            for place in _places(codes[n / max(1, n.sum()) >= CONTAINED * highest[codes]]):
                table[i // 64, place] |= np.uint64(1 << i % 64)
        return cls(languages, table)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, its share of the corrected hits of all languages, and whether it is in none.

        A text is in no language if no filter has more hits than chance gives. Without filters
        nothing is known about texts with letters, so only those without letters are in none.
        """
        codes, owner, letters = gram_codes(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), letters == 0
        masks = np.full((len(self.table), len(codes)), np.uint64(2**64 - 1))
        for place in _places(codes):
            masks &= self.table[:, place]
        total = np.bincount(owner, minlength=len(texts))
        hits = np.stack([np.bincount(owner[_bit(masks, i)], minlength=len(texts)) for i in range(len(self.languages))], axis=1)
        own = np.maximum(0, (hits - total[:, None] * self.by_chance) / (1 - self.by_chance))
        foreign = total[:, None] * self.foreign_hits
        none = (hits <= foreign + ABOVE_CHANCE * np.sqrt(foreign * (1 - self.foreign_hits))).all(axis=1)
        best = own.argmax(axis=1)
        score = own[np.arange(len(texts)), best] / np.maximum(own.sum(axis=1), 1e-9)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)], \
            np.where(letters > 0, score, 0.0), none | (letters == 0)

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, languages=np.array(self.languages, np.str_), table=self.table)
        return out.getvalue()


@remembered
def _load(data: bytes) -> LanguageFilters:
    with np.load(io.BytesIO(data)) as stored:
        return LanguageFilters([str(x) for x in stored["languages"]], stored["table"])


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = 2_000) -> bytes:
    """Learn filters from about ``per_language`` texts of each language; rows without one are left out.

    The sample is small whatever the table's size, so one task counts its n-grams.
    """
    rows = text_rows(labelled.select(key, text, lang), key, text, lang=F.col(lang))
    sample = labelled_sample(rows, "lang", "key", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> bytes:
        counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for begin, end in batches_by_size(texts):
                codes, owner, _ = gram_codes(texts[begin:end])
                for language in set(langs[begin:end]):
                    counts[language] = _add(counts.get(language), codes[langs[begin:end][owner] == language])
        return LanguageFilters.learn(counts).dump()

    return fit_in_one_task(sample.select("text", "lang"), count)


def identify_languages(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (0 to 1) and ``in_none`` for every whole text.

    Texts that are NULL or have no letters are ``und`` with score 0. Of equally likely
    languages the first in the alphabet is taken. ``in_none`` marks texts without letters and
    those that no learned language fits better than chance; if none was learned, every text
    is ``und``, but only texts without letters are marked. Other columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(keys: list, texts: list[str]) -> pa.RecordBatch:
        languages, scores, none = _load(shared.value).predict(texts)
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(languages, pa.string()), pa.array(scores), pa.array(none)],
                               ["key", "lang_pred", "score", "in_none"])

    return map_texts(text_rows(documents, key, text), work, "key long, lang_pred string, score double, in_none boolean") \
        .withColumnRenamed("key", key)
