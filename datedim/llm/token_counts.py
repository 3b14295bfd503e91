"""Token counts without token ids: byte-pair merging with a heap over a linked list."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from datedim.llm.frames import map_texts, text_rows
from datedim.llm.words import TokenizerFile, WordMemory, Words, symbols, tokens_per_text
from datedim.llm.workers import remembered


def merged_length(parts: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain after all merges: the initial ones minus one for each merge.

    The lowest-ranked adjacent pair merges first, the leftmost of equal ones. ``parts`` is
    used up: a merged pair lives on at its left place.
    """
    n = left = len(parts)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((parts[i], parts[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= n or not parts[i] or ranks.get((parts[i], parts[j])) != rank:
            continue  # one of the two has merged with another neighbour
        parts[i] += parts[j]
        parts[j] = ""
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get((parts[i], parts[k]))) is not None:
                heapq.heappush(heap, (rank, i))
        h = before[i]
        if h >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
            heapq.heappush(heap, (rank, h))
    return left


class TokenCounter:
    """Counts the tokens of texts under a byte-pair tokenizer file."""

    def __init__(self, content: str):
        self._file = TokenizerFile.parse(content)
        self._ranks = {pair: i for i, pair in enumerate(self._file.merges)}
        self._memory = WordMemory(self._count, ids=False)

    def _count(self, words: list[str]) -> list[int]:
        specials, end, ranks = self._file.specials, self._file.word_end, self._ranks
        return [1 if w in specials else merged_length(symbols(w, end), ranks) for w in words]

    def count(self, texts: list[str]) -> np.ndarray:
        words = Words(texts, self._file)
        rows = self._memory.rows(words)
        return tokens_per_text(words, self._memory.counts[rows], len(texts))


@remembered
def _counter(content: str) -> TokenCounter:
    return TokenCounter(content)


def count_tokens(documents: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_json`` is the content of a byte-level tokenizer file. Special strings in a
    text count as one token; nothing is added or cut off. NULL and empty texts have 0 tokens,
    repeated rows are counted each, and other columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(keys: list, texts: list[str]) -> pa.RecordBatch:
        sizes = [len(t) if t.isascii() else len(t.encode()) for t in texts]
        counts = _counter(shared.value).count(texts)
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts)],
                               ["key", "n_bytes", "n_tokens"])

    return map_texts(text_rows(documents, key, text), work, "key long, n_bytes long, n_tokens long") \
        .withColumnRenamed("key", key)
