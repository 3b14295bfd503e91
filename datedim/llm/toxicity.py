"""Toxicity by multiple-instance learning: labels are for documents, scores for sentences.

A sentence's score is a logistic function of its words. A document is toxic unless all its
sentences are harmless (noisy-or), so training on document labels finds the sentences that
explain them, and a long document isn't toxic for its length.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datedim.llm.characters import (
    LETTER, SpanHasher, batches_by_size, character_classes, code_points, lower_case,
)
from datedim.llm.frames import fit_in_one_task, labelled_sample, map_texts, text_rows
from datedim.llm.workers import remembered

#: Codes of words and word beginnings (a power of two), and in how many sampled documents a code
#: must occur to get a weight: what a single text has says nothing of others, and training itself
#: holds down the weights of rare words.
CODES, LEAST_DOCUMENTS = 1 << 20, 2
#: Sentences that score less are taken as harmless, but for a text's worst one: thousands of them would add up.
SUSPICIOUS = 0.05
#: Lengths of the word beginnings that count besides whole words: inflected forms share them.
STEMS = (4, 5)
_ENDS = [ord(c) for c in ".!?\n。！？"]


class Sentences:
    """The sentences of a batch of texts that have words."""

    def __init__(self, texts: list[str]):
        points, bounds = code_points(texts)
        points = lower_case()[points]
        letter = character_classes()[points] == LETTER
        first = np.zeros(len(points) + 1, bool)
        first[bounds] = True
        start = letter.copy()
        start[1:] &= ~letter[:-1] | first[1:-1]
        stop = np.append(letter[:-1] & (~letter[1:] | first[1:-1]), letter[-1:])
        begin, end = np.flatnonzero(start), np.flatnonzero(stop) + 1
        after = first[:-1].copy()
        after[1:] |= np.isin(points[:-1], _ENDS)
        number = np.cumsum(after)[begin] if len(begin) else begin
        opens = np.flatnonzero(np.diff(number, prepend=-1))
        of_word = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(begin)))
        spans = [(begin, end, of_word)]
        for size in STEMS:
            longer = end - begin > size
            spans.append((begin[longer], begin[longer] + size, of_word[longer]))
        hasher = SpanHasher(points)
        keys = np.concatenate([hasher.keys(a, b) for a, b, _ in spans])
        #: The codes and the sentence of each; each sentence's text, and its place in that text.
        self.codes = (keys & np.uint64(CODES - 1)).astype(np.int32)
        self.of_code = np.concatenate([of for _, _, of in spans]).astype(np.int32)
        self.text = np.searchsorted(bounds, begin[opens], "right") - 1
        self.begin = begin[opens] - bounds[self.text]
        self.end = end[np.append(opens[1:], len(begin))[:len(opens)] - 1] - bounds[self.text]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def combine(harmless: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Noisy-or: one minus the product of each text's ``1 - score``, given as logarithms."""
    return -np.expm1(np.bincount(text, weights=harmless, minlength=texts))


def document_scores(scores: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Noisy-or of each text's suspicious sentences, and at least its worst sentence's score."""
    worst = np.zeros(texts)
    np.maximum.at(worst, text, scores)
    return np.maximum(worst, combine(np.log1p(-np.where(scores >= SUSPICIOUS, scores, 0.0)), text, texts))


class ToxicityModel:
    """A weight for each word code, and the sentence's starting value."""

    def __init__(self, weights: np.ndarray, base: float):
        self.weights, self.base = weights, base

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        """Each sentence's score; 0 if none of its words has a weight, as when nothing was learned."""
        evidence = np.bincount(sentences.of_code, weights=self.weights[sentences.codes], minlength=len(sentences.text))
        return np.where(evidence != 0, _logistic(self.base + evidence), 0.0)

    @classmethod
    def learn(cls, batches: Iterable[tuple[Sentences, np.ndarray]], steps: int = 120, rate: float = 0.3,
              decay: float = 2e-4) -> ToxicityModel:
        """Fit document labels by gradient steps over all sampled texts."""
        text, word, sentence, label, seen = [], [], [], [], np.zeros(CODES, np.int64)
        texts = sentences = 0
        for part, labels in batches:
            pairs = np.unique(part.text[part.of_code] * CODES + part.codes)
            seen += np.bincount(pairs % CODES, minlength=CODES)
            text.append((part.text + texts).astype(np.int32))
            word.append(part.codes.astype(np.int32))
            sentence.append((part.of_code + sentences).astype(np.int32))
            label.append(labels)
            texts += len(labels)
            sentences += len(part.text)
        weights = np.zeros(CODES, np.float32)
        if not sentences:
            return cls(weights, -8.0)
        text, word, sentence, label = map(np.concatenate, (text, word, sentence, label))
        common = np.flatnonzero(seen >= LEAST_DOCUMENTS)
        known = np.isin(word, common)
        column, sentence = np.searchsorted(common, word[known]), sentence[known]
        w, base = np.zeros(len(common)), -9.0
        mean, square = np.zeros(len(common) + 1), np.zeros(len(common) + 1)
        for step in range(1, steps + 1):
            score = _logistic(base + np.bincount(sentence, weights=w[column], minlength=sentences))
            toxic = np.clip(combine(np.log1p(-score), text, texts), 1e-6, 1 - 1e-6)
            pull = np.where(label == 1, -(1 - toxic) / toxic, 1.0)[text] * score
            slope = np.append(np.bincount(column, weights=pull[sentence], minlength=len(common)), pull.sum()) / texts
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
            w -= move[:-1]
            w = np.sign(w) * np.maximum(0, np.abs(w) - rate * decay / (np.sqrt(square[:-1] / (1 - 0.99**step)) + 1e-4))
            base -= move[-1]
        weights[common] = w
        return cls(weights, float(base))

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, weights=self.weights, base=self.base)
        return out.getvalue()


@remembered
def _load(data: bytes) -> ToxicityModel:
    with np.load(io.BytesIO(data)) as stored:
        return ToxicityModel(stored["weights"], float(stored["base"]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", per_label: int = 4_000) -> bytes:
    """Train on about ``per_label`` toxic and as many harmless documents of those in ``labels``.

    The sample is small whatever the tables' size, so every executor gets its keys and one
    task fits the model. Rows without a label and labels without a document are left out.
    """
    chosen = labelled_sample(labels.select(F.col(key).alias("key"), F.col(label).alias("label")), "label", "key", per_label)
    sample = text_rows(documents, key, text).join(F.broadcast(chosen), "key")

    def fit(batches: Iterator[pa.RecordBatch]) -> bytes:
        def parts() -> Iterator[tuple[Sentences, np.ndarray]]:
            for batch in batches:
                texts, labels = batch.column("text").to_pylist(), np.array(batch.column("label").to_pylist(), np.int64)
                for a, b in batches_by_size(texts):
                    yield Sentences(texts[a:b]), labels[a:b]

        return ToxicityModel.learn(parts()).dump()

    return fit_in_one_task(sample.select("text", "label"), fit)


def score_toxicity(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """``key``, ``score`` (0 to 1), ``predicted`` and ``offending`` for every whole text.

    ``predicted`` is 1 from ``threshold`` on. ``offending`` lists the sentences whose own score
    reaches it, with ``begin`` and ``end`` in characters. NULL texts, texts without words and,
    if ``model`` was learned without labels, all texts score 0. Repeated rows are scored each; other columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(keys: list, texts: list[str]) -> pa.RecordBatch:
        sentences = Sentences(texts)
        scores = _load(shared.value).sentence_scores(sentences)
        document = document_scores(scores, sentences.text, len(texts))
        offending: list[list[dict]] = [[] for _ in texts]
        for i in np.flatnonzero(scores >= threshold).tolist():
            offending[sentences.text[i]].append(
                {"begin": int(sentences.begin[i]), "end": int(sentences.end[i]), "score": float(scores[i])})
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        return pa.record_batch(
            [pa.array(keys, pa.int64()), pa.array(document), pa.array((document >= threshold).astype(np.int32)),
             pa.array(offending, kind)], ["key", "score", "predicted", "offending"])

    return map_texts(text_rows(documents, key, text), work, "key long, score double, predicted int, "
                     "offending array<struct<begin:long,end:long,score:double>>").withColumnRenamed("key", key)
