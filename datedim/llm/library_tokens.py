"""Whole texts to token ids with the tokenizers library, one call for each new word."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from datedim.llm.words import TokenizerFile, WordMemory, Words, symbols, tokens_per_text
from datedim.llm.workers import remembered


class LibraryTokenizer:
    """Gives the ids that the library's ``encode`` gives with ``add_special_tokens=False``."""

    def __init__(self, content: str):
        self._file = TokenizerFile.parse(content)
        self._model = Tokenizer.from_str(content).model
        self._memory = WordMemory(self._encode)

    def _encode(self, words: list[str]) -> list[list[int]]:
        specials, tokenize = self._file.specials, self._model.tokenize
        return [[specials[w]] if w in specials else [t.id for t in tokenize("".join(symbols(w)))] for w in words]

    def encode(self, texts: list[str], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has. ``end_id`` follows each text."""
        words = Words(texts, self._file)
        rows = self._memory.rows(words)
        ids = self._memory.token_ids(rows)
        counts = tokens_per_text(words, self._memory.counts[rows], len(texts))
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
        return ids, counts


@remembered
def library_tokenizer(content: str) -> LibraryTokenizer:
    return LibraryTokenizer(content)
