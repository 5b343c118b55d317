"""Pack tokenised documents into fixed-size windows using best-fit decreasing (Ding et al., 2024).

Only documents longer than a window are split, into full-window chunks and one remainder. Chunks
are hash-partitioned into groups of bounded size and sorted by descending length. Each chunk is
then assigned to the open window in its group with the least remaining capacity that fits it.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from acopio.llm.arrays import (
    to_list_array,
    get_list_offsets,
    counts_to_offsets,
    get_parent_indices,
    to_python_strings,
    concat_ranges,
    slice_batches,
    get_text_bytes,
)
from acopio.llm.corpus import document_id, text_or_empty
from acopio.llm.word_cache import ID_LIST_TYPE, WordCache, broadcast_vocabulary
from acopio.operators.sizing import repartition_if_small

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "ids array<int>"
)
_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 64
_WORD_CACHE_SIZE = 350_000
_SLICE_BYTES = 2 * 2**20
_PIECES_PER_SLICE = 500


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    group_bytes: int = 16 * 2**20,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``window`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``end_id``, so a null or empty text is one token. As in that library, a special token appearing
    literally in a text is encoded as that token. Rows with null or duplicate ids are packed too.
    Chunks of equal length are ordered by id, which makes the result deterministic. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.

    Returns one row per chunk: ``doc_id``; ``start``, its token offset in the document; ``length``;
    ``ids_crc32`` over its ids as little-endian 32-bit integers; ``doc_tokens``; ``ids``, if
    ``keep_ids`` is set; ``sequence_id``, unique but not consecutive; and ``offset`` in the sequence.

    Each group holds about ``group_bytes`` of text and adds about half a window of extra padding.
    """
    texts = docs.select(document_id(), text_or_empty())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    encoder = broadcast_vocabulary(docs.sparkSession, tokenizer_path, _load_encoder)
    chunks = repartition_if_small(texts).mapInArrow(
        partial(_tokenize_and_split, encoder, end_id, window), _PIECES_SCHEMA
    )
    if not keep_ids:
        chunks = chunks.drop("ids")

    key_columns = ["doc_id", "start", "ids_crc32"]
    group = F.pmod(
        F.xxhash64(*key_columns), F.lit(math.ceil(total_bytes / group_bytes))
    )
    output_schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return (
        chunks.withColumn("group", group)
        .repartition("group")
        .sortWithinPartitions("group", F.desc("length"), *key_columns)
        .mapInArrow(partial(_pack_best_fit, window), output_schema)
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, ids, doc_ids, offsets)``, padded to ``window``.

    ``offsets`` holds the start position of each document in ``doc_ids``, for attention masking.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.flatten("pieces.ids")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.concat(ids, F.array_repeat(F.lit(pad_id), window - F.size(ids))).alias(
                "ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class OpenWindows:
    """One group's open windows, indexed by remaining capacity in a max segment tree.

    A leaf stores its capacity if some window has exactly that much left, otherwise 0. An internal
    node stores the maximum of its children, so the best fit is the leftmost leaf that fits.
    """

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting window and return the window index and offset."""
        if self._tree[1] < length:
            window_index = self._opened
            capacity = self._window
            self._opened += 1
        else:
            capacity = self._tightest(length)
            window_index = self._with_room[capacity].pop()
            self._update(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(window_index)
            self._update(capacity - length)
        return window_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def _pack_best_fit(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign sorted chunks to their group's windows in one streaming pass, without lookahead."""
    current_group = windows = None
    step = _PIECES_PER_SLICE
    for batch in (
        full_batch[i : i + step]
        for full_batch in batches
        for i in range(0, len(full_batch), step)
    ):
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                windows = OpenWindows(window)
            window_index, offset = windows.place(length)
            sequence_ids.append(group << 32 | window_index)
            offsets.append(offset)
        yield (
            batch.drop_columns("group")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )


def _tokenize_and_split(
    encoder: Callable[[], Callable],
    end_id: int,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        encoded = encoder()(batch["text"])
        offsets = get_list_offsets(encoded)
        ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id).astype(
            "<i4", copy=False
        )
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // window)
        doc_indices = get_parent_indices(chunk_counts)
        starts = concat_ranges(0, chunk_counts) * window
        lengths = np.minimum(window, token_counts[doc_indices] - starts)
        chunk_offsets = counts_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(chunk) for chunk in np.split(ids, chunk_offsets[1:-1])
                ],
                "doc_tokens": token_counts[doc_indices],
                "ids": to_list_array(ids, chunk_offsets),
            }
        )
    pa.default_memory_pool().release_unused()


def _load_encoder(file: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Return a cached per-word encoder if the tokenizer allows it, otherwise a per-text encoder."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _splits_like_byte_level_bpe(json.loads(file)):
        return lambda texts: _encode_each(tokenizer, to_python_strings(texts))
    # Byte-level tokens use one character per byte, so string length equals byte length.
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.bincount(
        list(vocabulary.values()), list(map(len, vocabulary))
    ).astype(int)
    encode_words = partial(_encode_words, tokenizer, token_bytes)
    return WordCache(_find_byte_level_splits, encode_words, _WORD_CACHE_SIZE).encode


def _splits_like_byte_level_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(f"{_PUNCTUATION} \n")
            or not token["content"].isascii()
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def _find_byte_level_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of a subset of the positions where the byte-level pre-tokenizer always splits."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = np.any([data == byte for byte in _PUNCTUATION.encode()], axis=0)
    # In UTF-8, all non-ASCII whitespace has a leading byte of C2 or E1 to E3.
    starts_non_space = is_visible | (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))
    split_mask = np.zeros(len(data), bool)
    split_mask[:-1] = (data[:-1] == 0x20) & starts_non_space[1:]
    split_mask[1:] |= (
        is_visible[:-1] & (data[1:] == 0x0A) | is_letter[:-1] & is_punctuation[1:]
    )
    return split_mask


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: list[str]
) -> pa.ListArray:
    """Encode words, concatenating those the tokenizer will split again to reduce call overhead."""
    starts = [
        i
        for i, word in enumerate(words)
        if i % _WORDS_PER_CALL == 0 or word[0] != " " or not word[1:2].strip()
    ]
    joined_words = [
        "".join(words[start:end]) for start, end in pairwise([*starts, len(words)])
    ]
    ids = _encode_each(tokenizer, joined_words).flatten()
    _, word_offsets = get_text_bytes(pa.array(words, pa.large_string()))
    return to_list_array(
        ids,
        np.searchsorted(counts_to_offsets(token_bytes[ids.to_numpy()]), word_offsets),
    )
