"""Texts as flat NumPy arrays, for the kernels that run inside tasks.

Many texts share one array. Their ``offsets`` hold where each begins, and then where the last ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Cut batches, between rows, into even slices with about ``size`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        total = max(sizes.sum(), 1)
        part = (np.cumsum(sizes) - 1) * max(round(total / size), 1) // total
        starts = np.flatnonzero(mark_run_starts(part))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts that are not null, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Texts as strings; null is empty, and bytes that are not UTF-8 become U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in encoded]


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets into ``lists.flatten()``."""
    return counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each value of a flat array, the number of the list it belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]`` on, one range after another."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Combine every ``width`` consecutive values in log(width) passes, whose parts may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes, in their order."""
    return reduce_sliding_windows(
        hashes, width, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


class Words(NamedTuple):
    """The runs of bytes between ASCII white space in some texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = get_text_bytes(texts)
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[text_offsets] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of one for every eight bytes and their place."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_eight(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            taken = eight_from[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return mix64(left.astype(np.uint64) * GOLDEN_GAMMA ^ taken)

        lengths = self.ends - self.starts
        hashes = hash_eight(self.starts, lengths)
        longer = np.flatnonzero(lengths > 8)
        further = (lengths[longer] - 1) // 8
        word = np.repeat(longer, further)
        skipped = 8 * concat_ranges(1, further)
        np.add.at(
            hashes,
            word,
            hash_eight(self.starts[word] + skipped, lengths[word] - skipped),
        )
        return hashes
