"""Encoding, token store, piece counts and packing against plain single-machine versions."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import packing, token_store
from marketlens.llm.encoding import Encoder
from marketlens.llm.piece_counts import PieceCounter, count_pieces, rank_file_pieces
from tests.llm.conftest import TEXTS


@pytest.fixture(scope="module")
def plain(tokenizers_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def cached(tokenizers_dir):
    return Encoder(f"{tokenizers_dir}/byte_bpe_50k.json")


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_cached_words_give_the_tokenizers_ids(cached, plain, documents):
    texts = TEXTS + [r.text for r in documents.select("text").collect()]
    assert cached.encode(texts) == [as_bytes(plain(t)) for t in texts]


def test_an_added_token_in_a_text_keeps_its_id(cached, plain):
    text = "plain words <|endoftext|> and more"
    assert 50256 in plain(text) and cached.encode([text]) == [as_bytes(plain(text))]


def test_words_around_newlines_are_cached_one_by_one(tokenizers_dir, plain):
    fresh = Encoder(f"{tokenizers_dir}/byte_bpe_50k.json")
    texts = [f"so w{i}.\nThen{j} on" for i in range(30) for j in range(30)]
    assert fresh.encode(texts) == [as_bytes(plain(t)) for t in texts]
    assert len(fresh._words) <= 30 + 30 + 1  # not one for each of the 900 pairs


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="ab ,.'s\n\t\r  \x1cé1", max_size=30))
def test_any_white_space_is_cut_right(cached, plain, text):
    assert cached.encode([text]) == [as_bytes(plain(text))]


def test_token_store_round_trip(spark, odd_docs, scratch, tokenizers_dir, plain):
    folder = f"{scratch.folder}/store"
    token_store.write_token_store(odd_docs.repartition(5), folder, f"{tokenizers_dir}/byte_bpe_50k.json")
    got = sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_store.read_token_store(spark, folder).collect())
    start, expected = 0, []
    for key, text in sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: (r[0], r[1] or "")):
        ids = plain(text)
        expected.append((key, start, len(ids), as_bytes(ids)))
        start += len(ids)
    assert got == expected
    some = token_store.read_token_store(spark, folder, ids=[3, 5]).collect()
    assert {r.doc_id for r in some} == {3, 5}


def test_token_store_of_nothing(spark, odd_docs, scratch, tokenizers_dir):
    folder = f"{scratch.folder}/empty"
    token_store.write_token_store(odd_docs.limit(0), folder, f"{tokenizers_dir}/byte_bpe_50k.json")
    assert token_store.read_token_store(spark, folder).count() == 0


def greedy(word: bytes, pieces: set) -> int | None:
    total = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), None)
        if size is None:
            return None
        word, total = word[size:], total + 1
    return total


@settings(max_examples=500, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=5).map(lambda b: bytes(97 + x % 3 for x in b)), max_size=12),
       st.binary(max_size=14).map(lambda b: bytes(97 + x % 3 for x in b)))
def test_automaton_counts_the_longest_matches(pieces, word):
    assert PieceCounter(pieces).count(word) == greedy(word, pieces)


def test_piece_counts_of_documents(odd_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    pieces = set(rank_file_pieces(path))
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for row in count_pieces(odd_docs, path).collect():
        words = (texts[row.doc_id] or "").encode().split()
        assert row.n_words == len(words)
        if len(words) and len(words[0]) < 100:
            assert row.n_pieces == sum(greedy(b" " + w, pieces) for w in words)


def check_packing(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_packing_of_odd_documents(odd_docs, scratch, tokenizers_dir, plain):
    parts = scratch.store(packing.token_pieces(odd_docs, f"{tokenizers_dir}/byte_bpe_50k.json"), "pieces")
    rows = packing.pack(parts, scratch).collect()
    expected = []
    for r in odd_docs.collect():
        ids = plain(r.text)
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        expected += [(r.doc_id, i, a, b - a, zlib.crc32(as_bytes(ids[a:b]))) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in rows) == sorted(expected)
    assert check_packing(rows, 2048) == -(-sum(e[3] for e in expected) // 2048)


def test_packing_nothing(odd_docs, scratch, tokenizers_dir):
    parts = scratch.store(packing.token_pieces(odd_docs.limit(0), f"{tokenizers_dir}/byte_bpe_50k.json"), "none")
    assert packing.pack(parts, scratch).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 64), st.integers(1, 400)), max_size=12))
def test_patterns_hold_every_piece_once(counts):
    histogram = np.zeros(65, np.int64)
    for length, n in counts:
        histogram[length] += n
    held = np.zeros(65, np.int64)
    patterns = packing.packing_patterns(histogram, 64)
    for pattern, copies in patterns:
        assert copies > 0 and sum(length * each for length, each in pattern) <= 64
        for length, each in pattern:
            held[length] += each * copies
    assert (held == histogram).all()
    assert sum(n for _, n in patterns) <= sum(packing.best_fit(histogram.copy(), 64).values())


def test_the_program_beats_best_fit_where_that_is_greedy():
    histogram = np.zeros(2049, np.int64)
    histogram[[1200, 848, 900, 600, 500, 300]] = 500
    assert sum(n for _, n in packing.packing_patterns(histogram, 2048)) < sum(packing.best_fit(histogram.copy(), 2048).values())
