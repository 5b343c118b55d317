"""Fixed-width field extraction from Arrow batches. These helpers run on executors.

Spark's ``substring`` scans a UTF-8 line from the start on every call, so extracting hundreds of
fields that way is quadratic in the line length. Computing the character boundaries once per
batch is about ten times faster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from acopio.batch.layout import Field

# Latin-1 whitespace characters.
WHITESPACE = "\x09\x0a\x0b\x0c\x0d\x1c\x1d\x1e\x1f\x20\x85\xa0"

_SLICE_BYTES = 2 * 2**20


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``_SLICE_BYTES``, preserving row order."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _get_utf8_buffer(lines: pa.Array) -> pa.Buffer:
    """Return the concatenated UTF-8 bytes of all lines."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "")[
        0
    ].as_buffer()


def extract_raw_fields(lines: pa.Array, fields: Sequence[Field]) -> Iterator[pa.Array]:
    """Yield one array of raw values per field, truncating values at the end of short lines."""
    lines = lines.cast(pa.string())
    buffer = _get_utf8_buffer(lines)
    # Index only UTF-8 continuation bytes, each by the number of characters that start before it.
    continuations = np.flatnonzero(np.frombuffer(buffer, np.int8) < -64)
    continuations -= np.arange(len(continuations))
    lengths = pc.utf8_length(lines).to_numpy()
    line_starts = np.cumsum(lengths) - lengths

    @lru_cache(maxsize=1)
    def get_byte_offsets(num_chars: int) -> np.ndarray:
        """Return the buffer offset after the first ``num_chars`` characters of each line.

        The last result is cached because a field usually starts where the previous one ends.
        """
        char_offsets = line_starts + np.minimum(num_chars, lengths)
        return char_offsets + np.searchsorted(continuations, char_offsets, side="right")

    # As Arrow string offsets, these alternate between field values and the text between them.
    value_indices = pa.array(np.arange(0, 2 * len(lines), 2))
    offsets = np.empty(2 * len(lines), np.int32)
    for field in fields:
        offsets[0::2] = get_byte_offsets(field.pos_ini - 1)
        offsets[1::2] = get_byte_offsets(field.pos_fin)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), buffer
        )
        yield segments.take(value_indices)


def clean_field(raw_values: pa.Array, null_tokens: pa.Array) -> pa.Array:
    """Trim whitespace, returning null for null tokens padded only with spaces and tabs."""
    trimmed = pc.ascii_trim(raw_values, " \t")
    return pc.if_else(
        pc.is_in(trimmed, null_tokens), None, pc.utf8_trim(trimmed, WHITESPACE)
    )


def to_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points (256 for any beyond Latin-1) and the line lengths."""
    lines = lines.cast(pa.string())
    codes = np.frombuffer(
        _get_utf8_buffer(lines).to_pybytes().decode().encode("utf-32-le"), np.uint32
    )
    return np.minimum(codes, 256), pc.utf8_length(lines).to_numpy()


def build_char_class_matrix(
    lines: pa.Array, width: int, char_classes: np.ndarray
) -> np.ndarray:
    """Classify each line's first ``width`` characters, returning a (position, line) matrix.

    ``char_classes`` is a lookup table with an entry for each Latin-1 character, then one for all
    other characters, then one for positions past the end of a line.
    """
    codes, lengths = to_code_points(pc.utf8_slice_codeunits(lines, 0, width))
    matrix = np.full((len(lines), width), char_classes[-1])
    matrix[np.arange(width) < lengths[:, None]] = char_classes[codes]
    return np.ascontiguousarray(matrix.T)
