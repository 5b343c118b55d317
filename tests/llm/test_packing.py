from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from acopio.llm import queries
from acopio.llm.packing import (
    OpenWindows,
    _load_encoder,
    assemble_sequences,
    pack_documents,
)
from acopio.llm.word_cache import ID_LIST_TYPE, WordCache, get_tokenizer_path
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,!'-é漢🙂\0",
    "a",
    "Word",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_BPE, "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return _load_encoder(Path(path).read_bytes()), Tokenizer.from_file(path)


def expected_pieces(rows, window):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), window):
            chunk = np.array(token_ids[start : start + window], "<u4")
            yield doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids)


def sequence_lengths(chunks, window):
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= window
    return lengths


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_word_cache_evicts_least_recently_used_words():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.append(words)
        return pa.array([[len(word)] for word in words], ID_LIST_TYPE)

    cache = WordCache(lambda data: data == 32, encode_as_lengths, capacity=2)
    results = [
        cache.encode(pa.array([t])).to_pylist() for t in (" a bb a", " ccc a", " bb a")
    ]
    assert results == [[[2, 3, 2]], [[4, 2]], [[3, 2]]]
    assert cache_misses == [[" a", " bb"], [" ccc"], [" bb"]]


@given(st.sampled_from([1, 7, 16]), st.data())
def test_place_selects_best_fit_window(window, data):
    lengths = data.draw(st.lists(st.integers(1, window)))
    windows = OpenWindows(window)
    free_space = defaultdict(lambda: window)
    for length in lengths:
        best_fit = min(
            (space for space in free_space.values() if space >= length), default=window
        )
        window_id, offset = windows.place(length)
        assert free_space[window_id] == best_fit == window - offset
        free_space[window_id] -= length


def test_packs_all_sample_tokens_with_minimal_padding(spark, data_root):
    chunks = queries.packing(spark, f"{data_root}/sf0.01").collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks],
        expected_pieces(read_sample_rows(data_root), 2048),
    )
    lengths = sequence_lengths(chunks, 2048)
    assert lengths.total() > 0.995 * 2048 * len(lengths)


def test_edge_cases_round_trip_across_multiple_packing_groups(shuffling):
    rows = edge_case_rows() + [(i, random_text(i, i)) for i in range(60)]
    docs = make_documents(shuffling, rows)
    packed_df = pack_documents(
        docs, get_tokenizer_path(BYTE_BPE), 1, window=100, group_bytes=100_000
    )
    chunks = packed_df.collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected_pieces(rows, 100))
    lengths = sequence_lengths(chunks, 100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, -1, 100).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[chunk.offset : chunk.offset + chunk.length] == chunk.ids
        assert zlib.crc32(np.array(chunk.ids, "<u4")) == chunk.ids_crc32
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert sequence.ids.count(-1) == 100 - lengths[chunk.sequence_id]


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            make_documents(spark, []), get_tokenizer_path(BYTE_BPE), 1
        ).collect()
        == []
    )
