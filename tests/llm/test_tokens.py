"""Token counts, ids, files and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import unicodedata
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from datedim.llm.bpe_automaton import MergeAutomaton, encode_and_decode
from datedim.llm.characters import SpanHasher, code_points
from datedim.llm.frame_of_reference import pack, unpack
from datedim.llm.frames import map_texts, text_rows
from datedim.llm.library_tokens import LibraryTokenizer, library_tokenizer
from datedim.llm.packing import pack_documents, plan_sequences
from datedim.llm.token_counts import count_tokens, merged_length
from datedim.llm.token_files import read_token_files, write_token_files
from tests.llm.conftest import texts_of


@pytest.fixture(params=["odd_documents", "documents"])
def some(request):
    return request.getfixturevalue(request.param)


def library_ids(tokenizer_dir, name, texts):
    library = Tokenizer.from_file(str(tokenizer_dir / name))
    return {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts(some, tokenizer_dir, name):
    texts = texts_of(some)
    expected = {i: (len(texts[i].encode()), len(ids)) for i, ids in library_ids(tokenizer_dir, name, texts).items()}
    found = count_tokens(some, (tokenizer_dir / name).read_text()).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == expected


def test_characters_newer_than_python(tokenizer_dir):
    """Letters and digits that only the library knows split words as it does."""
    newer = [chr(i) for i in range(0x40000) if unicodedata.category(chr(i)) == "Cn"]
    texts = {i: f"a{c}1{c} {c}b" for i, c in enumerate(newer[:20_000])}
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, counts = LibraryTokenizer((tokenizer_dir / name).read_text()).encode(list(texts.values()))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        assert [p.tolist() for p in parts] == list(library_ids(tokenizer_dir, name, texts).values())


def test_long_regular_words_are_told_apart():
    """Words of 4,096 letters in the pattern on which polynomial hashes agree."""
    word = "a"
    for _ in range(12):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    points, bounds = code_points([f"x{word}x", f"x{other}x"])
    assert len(set(SpanHasher(points).keys(bounds[:-1], bounds[1:]).tolist())) == 2


def merge_plainly(parts, ranks):
    parts = list(parts)
    while True:
        best = min(((ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks), default=None)
        if best is None:
            return parts
        parts[best[1]:best[1] + 2] = ["".join(parts[best[1]:best[1] + 2])]


def test_heap_and_automaton_on_random_merges():
    rng = random.Random(3)
    for _ in range(60):
        vocabulary, merges = ["a", "b", "c"], []
        while len(merges) < 12:
            pair = rng.choice(vocabulary), rng.choice(vocabulary)
            if "".join(pair) not in vocabulary:
                merges.append(pair)
                vocabulary.append("".join(pair))
        ranks = {p: i for i, p in enumerate(merges)}
        ids = {v: i for i, v in enumerate(vocabulary)}
        automaton = MergeAutomaton(ids, merges)
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 14)))
            expected = merge_plainly(word, ranks)
            assert merged_length(list(word), ranks) == len(expected)
            assert automaton.encode(word) == [ids[p] for p in expected], (merges, word)


def test_encode_and_decode(some, tokenizer_dir):
    name = "word_bpe_49k.json"
    library = Tokenizer.from_file(str(tokenizer_dir / name))
    content = (tokenizer_dir / name).read_text()
    expected = library_ids(tokenizer_dir, name, texts_of(some))
    decoded = {i: library.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    rows = encode_and_decode(some, content).collect()
    assert {r.doc_id: r.ids for r in rows} == expected
    assert {r.doc_id: r.decoded for r in rows} == decoded
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in encode_and_decode(some, content, digest=True).collect():
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(expected[r.doc_id]), sha(" ".join(map(str, expected[r.doc_id]))), sha(decoded[r.doc_id]))


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("highest", [1, 2, 50257, 2**32])
@pytest.mark.parametrize("share", [0.5, 0.98, 1.0])
def test_blocks_round_trip(size, highest, share):
    values = np.random.default_rng(size).integers(0, highest, size).astype(np.uint32)
    values[::50] = highest - 1
    assert np.array_equal(unpack(pack(values, share)), values)


def test_token_files(spark, some, scratch, tokenizer_dir, monkeypatch):
    monkeypatch.setattr("datedim.llm.token_files.SHARD_ROWS", 40)
    name = "byte_bpe_50k.json"
    expected = library_ids(tokenizer_dir, name, texts_of(some))
    write_token_files(some, f"{scratch}/ids", (tokenizer_dir / name).read_text(), end_id=2)
    start = 0
    rows = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/ids").collect()}
    assert rows.keys() == expected.keys()
    for i in sorted(expected):
        assert rows[i].start == start
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == [*expected[i], 2]
        start += rows[i].n_tokens


def check_packing(rows, capacity):
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_packed_ids_are_not_compressed_again(some, scratch, tokenizer_dir):
    write_token_files(some, f"{scratch}/plain", (tokenizer_dir / "byte_bpe_50k.json").read_text())
    footers = [pq.read_metadata(f) for f in Path(scratch, "plain").glob("*.parquet")]
    chunks = [m.row_group(g).column(c) for m in footers for g in range(m.num_row_groups) for c in range(m.num_columns)]
    assert {c.compression for c in chunks if c.path_in_schema == "ids"} == {"UNCOMPRESSED"}


def test_workers_forget_tokenizers_when_other_work_begins(some, tokenizer_dir):
    pack_documents(some, (tokenizer_dir / "word_bpe_49k.json").read_text()).collect()

    def held(keys: list, texts: list[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([library_tokenizer.cache_info().currsize] * len(keys))], ["n"])

    assert {r.n for r in map_texts(text_rows(some), held, "n long").collect()} == {0}


@pytest.mark.parametrize("capacity", [7, 64, 2048])
def test_packing(some, tokenizer_dir, capacity, monkeypatch):
    monkeypatch.setattr("datedim.llm.packing._GROUP_ROWS", 100)
    name = "word_bpe_49k.json"
    expected = library_ids(tokenizer_dir, name, texts_of(some))
    rows = pack_documents(some, (tokenizer_dir / name).read_text(), capacity, 0).collect()
    ids: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) == r.piece * capacity
        assert zlib.crc32(r.ids) == r.ids_crc32
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*x, 0] for i, x in expected.items()}
    total = sum(r.length for r in rows)
    assert check_packing(rows, capacity) <= max(-(-total // capacity) * 1.03 + 1, sum(2 * r.length > capacity for r in rows))


def fewest(lengths, capacity):
    """The fewest sequences, by trying every place for each piece."""
    best = len(lengths)

    def place(i, room):
        nonlocal best
        if len(room) >= best:
            return
        if i == len(lengths):
            best = len(room)
            return
        for k in {g: k for k, g in enumerate(room) if g >= lengths[i]}.values():
            place(i + 1, [*room[:k], room[k] - lengths[i], *room[k + 1:]])
        place(i + 1, [*room, capacity - lengths[i]])

    place(0, [])
    return best


def test_plan_is_close_to_the_fewest_sequences():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.choice([10, 24, 30])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = plan_sequences({n: lengths.count(n) for n in lengths}, capacity)
        assert sum(s.count for s in plan) == len(lengths)
        used = {s.sequence + i // s.each for s in plan for i in range(s.count)}
        best = fewest(lengths, capacity)
        assert len(used) <= best + 1
        if all(3 * n > capacity for n in lengths):
            assert len(used) == best


def test_no_documents(spark, no_documents, scratch, tokenizer_dir):
    byte, word = ((tokenizer_dir / f).read_text() for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    assert count_tokens(no_documents, byte).collect() == []
    assert encode_and_decode(no_documents, word).collect() == []
    assert pack_documents(no_documents, word).collect() == []
    write_token_files(no_documents, f"{scratch}/none", byte)
    assert read_token_files(spark, f"{scratch}/none").collect() == []
