"""Byte-pair encoding and decoding with a deterministic automaton over tokens.

The automaton reads exactly the token sequences that merging can produce. It starts as one
state with an arc for each symbol. Every merge (u, v) -> w then adds a gadget: the state
after u is copied without its arc for v, the arcs for u lead to the copy, and wherever u
could start, w can start as well and leads to where v led. So each token leads to one state,
and a word has one path whose labels spell it: its encoding.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from datedim.llm.frames import map_texts, text_rows
from datedim.llm.words import TokenizerFile, WordMemory, Words, symbols, tokens_per_text
from datedim.llm.workers import remembered


class MergeAutomaton:
    """The automaton of a list of merges, with a table of the arcs that texts have used."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.labels = {i: label for label, i in vocabulary.items()}
        self._word_end = word_end
        merged = {left + right for left, right in merges}
        #: The labels that some path carries: the symbols, and what reachable merges make.
        self._tokens = {label: i for label, i in vocabulary.items() if label not in merged}
        # The gadgets: the merge that made each token, the token's parts, and the merge from
        # which on one token can't follow another.
        self._made: dict[int, int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._blocked: dict[tuple[int, int], int] = {}
        for step, (left, right) in enumerate(merges):
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if left in self._tokens and right in self._tokens and self._follows(u, v, step):
                self._blocked[u, v] = step
                if w not in self._made:
                    self._made[w], self._parts[w] = step, (u, v)
                    self._tokens[left + right] = w
        self._steps = len(merges)
        self._longest = max(map(len, self._tokens), default=0)
        self._arcs: dict[tuple[int, int], bool] = {}

    def _follows(self, last: int, token: int, now: int) -> bool:
        """Whether the state after ``last`` has an arc for ``token`` before merge number ``now``.

        Undoes gadgets, the latest first, until both tokens are symbols.
        """
        while True:
            if self._blocked.get((last, token), now) < now:
                return False
            born, since = self._made.get(token, -1), self._made.get(last, -1)
            if born < 0 and since < 0:
                return True
            if born >= since:  # the arc came, after that merge's block, with the one for the left part
                now, token = born + 1, self._parts[token][0]
            else:  # the state began as the one after the last token's right part
                now, last = since, self._parts[last][1]

    def _arc(self, last: int, token: int) -> bool:
        ok = self._arcs.get((last, token))
        if ok is None:
            if len(self._arcs) > 2_000_000:
                self._arcs.clear()
            ok = self._arcs[last, token] = self._follows(last, token, self._steps)
        return ok

    def encode(self, word: str) -> list[int]:
        """The ids on the word's path; ``word`` is one pre-split word.

        One path spells each beginning of the word, and its last arc leads on from the path of
        a shorter beginning. So one pass finds every beginning's last token, and nothing is undone.
        """
        letters, end, tokens = "".join(symbols(word)), self._word_end, self._tokens
        n = len(letters)
        starts, states = [0] * (n + 1), [-1] * (n + 1)  # each beginning's last token: where it starts, and its id
        for stop in range(1, n + 1):
            for start in range(max(0, stop - self._longest), stop):
                token = tokens.get(letters[start:stop] + end if stop == n else letters[start:stop])
                if token is not None and (start == 0 or self._arc(states[start], token)):
                    starts[stop], states[stop] = start, token
                    break
            else:
                raise ValueError(f"no path spells {word!r}")
        path, at = [], n
        while at:
            path.append(states[at])
            at = starts[at]
        return path[::-1]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, joined by single spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


class AutomatonTokenizer:
    """Encodes and decodes whole texts under a byte-pair tokenizer file."""

    def __init__(self, content: str):
        self._file = TokenizerFile.parse(content)
        self._automaton = MergeAutomaton(self._file.vocabulary, self._file.merges, self._file.word_end)
        self._automaton.labels |= {i: s for s, i in self._file.specials.items()}
        self._memory = WordMemory(self._encode)

    def _encode(self, words: list[str]) -> list[list[int]]:
        specials, encode = self._file.specials, self._automaton.encode
        return [[specials[w]] if w in specials else encode(w) for w in words]

    def encode(self, texts: list[str]) -> list[list[int]]:
        words = Words(texts, self._file)
        rows = self._memory.rows(words)
        ids = self._memory.token_ids(rows).tolist()
        ends = tokens_per_text(words, self._memory.counts[rows], len(texts)).cumsum().tolist()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends, strict=False)]

    def decode(self, ids: list[int]) -> str:
        return self._automaton.decode(ids)


@remembered
def tokenizer(content: str) -> AutomatonTokenizer:
    return AutomatonTokenizer(content)


def encode_and_decode(documents: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
                      digest: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``key``, ``n_tokens``, ``ids`` (array of int) and ``decoded`` (the labels of the
    ids, joined by spaces). With ``digest`` the last two are replaced by ``ids_sha256`` (of the
    decimal ids joined by spaces) and ``decoded_sha256``, which keeps long results out of the
    exchange between Python and Spark. NULL and empty texts have no ids and an empty
    decoded text; repeated rows are encoded each; other columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(keys: list, texts: list[str]) -> pa.RecordBatch:
        model = tokenizer(shared.value)
        encoded = model.encode(texts)
        if digest:
            sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
            results = [pa.array([sha(" ".join(map(str, ids))) for ids in encoded], pa.string()),
                       pa.array([sha(model.decode(ids)) for ids in encoded], pa.string())]
        else:
            results = [pa.array(encoded, pa.list_(pa.int32())), pa.array(map(model.decode, encoded), pa.string())]
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(map(len, encoded), pa.int64()), *results],
                               ["key", "n_tokens", *names])

    names = ["ids_sha256", "decoded_sha256"] if digest else ["ids", "decoded"]
    kinds = "ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>, decoded string"
    return map_texts(text_rows(documents, key, text), work, f"key long, n_tokens long, {kinds}") \
        .withColumnRenamed("key", key)
