"""Word-level token cache that avoids re-tokenising repeated words on a Python worker."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from acopio.llm.arrays import (
    to_list_array,
    get_list_offsets,
    to_python_strings,
    get_text_bytes,
)

T = TypeVar("T")

ID_LIST_TYPE = pa.list_(pa.int32())
_MAX_CACHED_WORD_BYTES = 64


def get_tokenizer_path(name: str) -> str:
    """Return the path to a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a lazy getter for the object ``factory`` builds.

    Workers reuse broadcast values across tasks, so the object and its caches are reused too.
    """
    vocab_broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_create() -> T:
        if "built" not in vocab_broadcast.value:
            vocab_broadcast.value["built"] = factory(vocab_broadcast.value["file"])
        return vocab_broadcast.value["built"]

    return get_or_create


class WordCache:
    """Tokenises texts word by word, with an LRU cache of up to ``capacity`` words.

    ``find_boundaries`` flags the bytes before which a text can be split without changing its
    tokens. ``encode_words`` returns a list of token ids per word. Long words are not cached: in
    writing systems without spaces they can be entire texts, which would exhaust memory.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], pa.ListArray],
        capacity: int = 750_000,
    ):
        # Arrow's default allocator would double the footprint by holding memory NumPy cannot reuse.
        pa.set_memory_pool(pa.system_memory_pool())
        self._cuts = find_boundaries
        self._encode = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_text_bytes(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.flatten(), get_list_offsets(ids)[np.searchsorted(boundaries, offsets)]
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        batch_positions = (
            pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        )
        is_unused = batch_positions < 0
        take_indices = np.full(len(unique_words), -1)
        take_indices[batch_positions[~is_unused]] = np.flatnonzero(~is_unused)
        miss_indices = np.flatnonzero(take_indices < 0)
        take_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_ids = self._encode(to_python_strings(unique_words.take(miss_indices)))
        ids = pa.concat_arrays([self._ids, new_ids]).take(take_indices)
        is_cacheable = (
            pc.binary_length(unique_words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )

        def merge_lru_entries(current: pa.Array, cached: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [current.filter(is_cacheable), cached.filter(is_unused)]
            )[: self._capacity]

        self._words = merge_lru_entries(unique_words, self._words)
        self._ids = merge_lru_entries(ids, self._ids)
        return ids
