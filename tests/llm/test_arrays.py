from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from acopio.llm.arrays import Words


def assert_no_hash_collisions(texts: list[str]) -> None:
    words = [word for text in texts for word in text.encode().split()]
    hashes = Words.of(pa.array(texts, pa.string())).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab\0ñ", max_size=30)).map(" ".join), max_size=5))
def test_hashes_match_only_for_equal_words(texts):
    assert_no_hash_collisions(texts + texts[::-1])


def test_long_word_hash_depends_on_every_byte_and_its_position():
    mutated = ["x" * i + "y" + "x" * (39 - i) for i in range(40)]
    swapped = ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    long_word = "x" * 3_000_000
    assert_no_hash_collisions(
        [*mutated, *swapped, long_word, f"a {long_word}", long_word[:-1] + "y"]
    )
