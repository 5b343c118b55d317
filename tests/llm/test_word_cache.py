from __future__ import annotations

import pyarrow as pa

from acopio.llm.word_cache import ID_LIST_TYPE, WordCache


def collect_cache_misses(texts: list[str], capacity: int) -> list[str]:
    """Encode each text in turn, using UTF-8 bytes as token IDs, and return the cache misses."""
    misses = []

    def encode(words: list[str]) -> pa.ListArray:
        misses.extend(words)
        return pa.array([list(word.encode()) for word in words], ID_LIST_TYPE)

    cache = WordCache(lambda data: data == ord(" "), encode, capacity)
    for text in texts:
        assert cache.encode(pa.array([text])).to_pylist() == [list(text.encode())]
    return misses


def test_evicts_least_recently_used_word():
    texts = [" a b a", " a", "", " c", " a", " b"]
    assert collect_cache_misses(texts, capacity=2) == [" a", " b", " c", " b"]


def test_long_text_without_spaces_is_encoded_whole_but_not_cached():
    long_word = "漢字" * 500
    texts = [f"{long_word} a", f"{long_word} a"]
    assert collect_cache_misses(texts, capacity=100) == [long_word, " a", long_word]
