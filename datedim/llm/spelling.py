"""Grouping the spelling variants of a corpus: words one letter apart, and the usual form of rare ones.

Letters are hashed to a few symbols. For each reduced word, all reduced words that one edit
makes of it are generated and looked up among the reduced words of the vocabulary. Words
that meet so are compared by their own letters. An edit of a word is an edit of its reduced word, or
leaves that as it is, so no pair is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datedim.llm.frames import cut_lineage, text_rows

#: Words are runs of A-Z, a-z and U+00C0 to U+00FF; A-Z count as lower case. All else is a gap.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))
#: Different words that a task counts before it passes them on.
_COUNTED = 500_000
#: Reduced words are hashed as polynomials in this odd number, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bits of the filter that every task gets, 32 MB whatever the vocabulary.
_FILTER_BITS = 28
#: Characters of words that are edited at once.
_TOGETHER = 1 << 19


def words_of(text: str) -> list[str]:
    return text.encode("latin-1", "replace").translate(_LETTERS).decode("latin-1").split()


def count_words(documents: DataFrame, least_letters: int = 7, least_count: int = 2, key: str = "doc_id",
                text: str = "text", read: Callable[[int, str], str] | None = None) -> DataFrame:
    """``word, n``: words of whole texts with at least ``least_letters`` letters that occur ``least_count`` times.

    ``read(key, word)`` may replace a document's word before it is counted. NULL texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                   ["word", "n"])

        for batch in batches:
            for at, whole in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                words = [w for w in words_of(whole.as_py()) if len(w) >= least_letters]
                if read is None:
                    found.update(words)
                else:
                    for word, n in Counter(words).items():
                        found[read(at, word)] += n
                if len(found) >= _COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    partial = text_rows(documents, key, text).mapInArrow(count, "word string, n long")
    return partial.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= least_count)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length with their letters, one word in a row, in blocks of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, _TOGETHER // length)
        for at in range(0, len(places), step):
            some = places[at:at + step]
            letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), np.uint32)
            yield some, letters.reshape(len(some), length)


class Reduced:
    """Reduced words of one length, and all that one edit makes of them, as 64-bit hashes."""

    def __init__(self, letters: np.ndarray, symbols: int):
        self.symbols = symbols
        spread = letters.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        self.codes = (spread >> np.uint64(33)) % np.uint64(symbols) + np.uint64(1)
        self.powers = _powers(_BASE, letters.shape[1] + 1)
        terms = self.codes * self.powers[:-1]
        self.before = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
        np.cumsum(terms, axis=1, out=self.before[:, 1:])
        self.own = self.before[:, -1]

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, hash) of the reduced words themselves and of every different edit of them, in blocks."""
        rows = np.arange(len(self.own))
        yield rows, self.own
        codes, powers, before = self.codes, self.powers, self.before
        after = self.own[:, None] - before
        new_run = np.ones(codes.shape, bool)
        new_run[:, 1:] = codes[:, 1:] != codes[:, :-1]
        # Leaving out any symbol of a run gives the same word, and so does adding one to it.
        shorter = before[:, :-1] + after[:, 1:] * np.uint64(_INVERSE)
        row, column = np.nonzero(new_run)
        yield row, shorter[row, column]
        for symbol in range(1, self.symbols + 1):
            symbol = np.uint64(symbol)
            row, column = np.nonzero(codes != symbol)
            yield row, (self.own[:, None] + (symbol - codes) * powers[:-1])[row, column]
            extends = np.zeros(before.shape, bool)
            extends[:, 1:] = codes == symbol
            row, column = np.nonzero(~extends)
            yield row, (before + symbol * powers + after * np.uint64(_BASE))[row, column]


def _filter_place(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - _FILTER_BITS)


def _with_hashes(vocabulary: DataFrame, symbols: int) -> DataFrame:
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.zeros(batch.num_rows, np.uint64)
            for places, letters in _by_length(batch.column("word").to_pylist()):
                hashes[places] = Reduced(letters, symbols).own
            yield batch.append_column("reduced", pa.array(hashes.view(np.int64))) \
                .append_column("place", pa.array(_filter_place(hashes).astype(np.int64)))

    return vocabulary.select("word", "n").mapInArrow(reduce, "word string, n long, reduced long, place long")


def _present(hashed: DataFrame) -> np.ndarray:
    """A bit for each place of the filter that a reduced word of the vocabulary has."""
    bits = np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
    number = F.col("place") + 1  # Spark's buckets and bits start from 1
    parts = hashed.groupBy(F.bitmap_bucket_number(number).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    for bucket, part in parts.toLocalIterator():
        size = len(part)
        bits[(bucket - 1) * size:bucket * size] |= np.frombuffer(part, np.uint8)
    return bits


def near_words(vocabulary: DataFrame, symbols: int = 12) -> DataFrame:
    """``word, n, near, near_n``: all ordered pairs of words that differ by one inserted, deleted or replaced letter.

    ``vocabulary`` has different words and their counts. ``symbols`` is the size of the reduced alphabet: more
    symbols mean more edits to look up, but fewer words that meet by chance.
    """
    hashed = cut_lineage(_with_hashes(vocabulary, symbols))
    shared = vocabulary.sparkSession.sparkContext.broadcast(_present(hashed))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            for places, letters in _by_length(words.to_pylist()):
                for rows, hashes in Reduced(letters, symbols).edits():
                    at = _filter_place(hashes)
                    known = np.flatnonzero((shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1)
                    if len(known):
                        origin = pa.array(places[rows[known]])
                        yield pa.record_batch([words.take(origin), batch.column("n").take(origin),
                                               pa.array(hashes[known].view(np.int64))], ["word", "n", "reduced"])

    edited = hashed.select("word", "n").mapInArrow(edit, "word string, n long, reduced long")
    others = hashed.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return edited.join(others, "reduced").where(F.levenshtein("word", "near", 1) == 1).drop("reduced")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the ``form`` of words leads, for every word that has one. Forms never lead in a circle."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if not roots.where("_moved").limit(1).count():
            return roots.select("word", "root")
        roots = roots.drop("_moved")


def spelling_variants(vocabulary: DataFrame, times: int = 10, symbols: int = 12) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``vocabulary`` has different words with their counts ``n``. ``n_near`` counts the words one
    letter apart. The most frequent of them (ties: the first in code-point order) is the word's ``form`` if it
    is ``times`` as frequent as the word, at least; ``root`` is the last word that forms lead to,
    the word itself without a form. An empty vocabulary gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    vocabulary = cut_lineage(vocabulary.select("word", F.col("n").cast("long").alias("n")))
    best = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = cut_lineage(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
