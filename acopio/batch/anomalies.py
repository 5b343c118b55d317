"""Anomaly ranking for records, based on the rarity of their field patterns.

A field's *pattern* is a bitmask of the character classes it contains, plus a leading-space flag.
It ignores the actual value, so a new card or amount is not anomalous, but a letter in an amount, a
control character or misaligned text is. There are 256 patterns, so the model (a count per field
and pattern) has a fixed size regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.batch.cutting import build_char_class_matrix
from acopio.batch.layout import Field
from acopio.batch.records import filter_record_lines
from acopio.operators.ordering import with_rank
from acopio.operators.sizing import repartition_if_small
from acopio.sources.scratch import materialize

_SPACE, _DIGIT, _LETTER, _MARK, _CONTROL, _STRAY, _ABSENT, _INDENTED = (
    1 << n for n in range(8)
)
_NUM_PATTERNS = 256
# A field's pattern is rare if it occurs in fewer than 1 in 128 records.
_RARE_PATTERN_BITS = 7.0
# A line is considered shifted when more than this fraction of its fields have rare patterns.
_SHIFTED_RATIO = 0.05
_OVERFLOW_BITS = 20.0


def _classify_character(character: str) -> int:
    if character == " ":
        return _SPACE
    if not character.isprintable():
        return _CONTROL
    if character.isalpha():
        return _LETTER
    if character.isascii():
        return _DIGIT if character.isdigit() else _MARK
    return _STRAY


def _compute_field_patterns(lines: pa.Array, fields: Sequence[Field]) -> np.ndarray:
    """Return the pattern of every field in every line as a (field, line) matrix."""
    char_classes = np.array(
        [*(_classify_character(chr(code)) for code in range(256)), _STRAY, _ABSENT],
        np.uint8,
    )
    class_matrix = build_char_class_matrix(
        lines, max(field.pos_fin for field in fields), char_classes
    )
    patterns = np.stack(
        [np.bitwise_or.reduce(class_matrix[f.pos_ini - 1 : f.pos_fin]) for f in fields]
    )
    leading_classes = class_matrix[[field.pos_ini - 1 for field in fields]]
    patterns[(leading_classes == _SPACE) & (patterns != _SPACE)] |= _INDENTED
    return patterns


def fit_pattern_surprisal(records: DataFrame, fields: Sequence[Field]) -> np.ndarray:
    """Return the surprisal of each pattern per field, in bits, as a (field, pattern) matrix."""
    cell_count = len(fields) * _NUM_PATTERNS

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros((len(fields), _NUM_PATTERNS), np.int64)
        for batch in batches:
            histogram += [
                np.bincount(row, minlength=_NUM_PATTERNS)
                for row in _compute_field_patterns(batch[0], fields)
            ]
        cells = np.flatnonzero(histogram)
        yield pa.record_batch({"cell": cells, "records": histogram.ravel()[cells]})

    partial_counts = records.select("line_text").mapInArrow(
        count_patterns, "cell bigint, records bigint"
    )
    counts = np.zeros(cell_count)
    for cell, total in partial_counts.groupBy("cell").sum("records").collect():
        counts[cell] = total
    counts = counts.reshape(len(fields), _NUM_PATTERNS)
    return np.log2((counts.sum(axis=1, keepdims=True) + 1) / (counts + 1))


def rank_anomalies(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Rank all records for review, most anomalous first, with the rank in ``place``.

    ``odd_fields`` counts the record's fields with a rare pattern and ``first_odd_field`` names the
    leftmost, where corruption usually starts. ``score`` is their total surprisal in bits plus the
    mean surprisal of all fields, so normal variation never outweighs one rare pattern. ``finding``
    is ``shifted``, ``cut_short``, ``overlong``, ``odd_value`` or ``usual``.
    """
    fields = sorted(fields, key=lambda field: field.pos_ini)
    width = max(field.pos_fin for field in fields)
    records = repartition_if_small(filter_record_lines(lines, fields))
    surprisal = fit_pattern_surprisal(records, fields)
    overflows = (
        F.substring("line_text", width + 1, 2**30).rlike(r"\S").alias("overflows")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([field.name for field in fields])
        for batch in batches:
            patterns = _compute_field_patterns(batch["line_text"], fields)
            bits = np.take_along_axis(surprisal, patterns, axis=1)
            is_rare = bits > _RARE_PATTERN_BITS
            columns = {
                "file_id": batch["file_id"],
                "line_no": batch["line_no"],
                "overflows": batch["overflows"],
                "chars": pc.utf8_length(batch["line_text"]).cast(pa.int32()),
                "bits": bits.sum(axis=0, where=is_rare) + bits.mean(axis=0),
                "odd_fields": is_rare.sum(axis=0, dtype=np.int32),
                "misplaced": (is_rare & (patterns & _ABSENT == 0)).sum(
                    axis=0, dtype=np.int32
                ),
                "first_odd_field": names.take(
                    pa.array(is_rare.argmax(axis=0), mask=~is_rare.any(axis=0))
                ),
            }
            yield pa.record_batch(columns)

    finding_expr = f"""CASE WHEN misplaced > {max(2, _SHIFTED_RATIO * len(fields))} THEN 'shifted'
                       WHEN chars < {width} THEN 'cut_short'
                       WHEN overflows THEN 'overlong'
                       WHEN odd_fields > 0 THEN 'odd_value'
                       ELSE 'usual' END AS finding"""
    scored = (
        records.select("file_id", "line_no", overflows, "line_text")
        .mapInArrow(
            score_batches,
            "file_id bigint, line_no bigint, overflows boolean, chars int, bits double, "
            "odd_fields int, misplaced int, first_odd_field string",
        )
        .selectExpr(
            "file_id",
            "line_no",
            f"round(bits + IF(overflows, {_OVERFLOW_BITS}D, 0D), 3) AS score",
            finding_expr,
            "odd_fields",
            "first_odd_field",
        )
    )
    ranked = with_rank(
        materialize(scored), [F.desc("score"), "file_id", "line_no"], "place"
    )
    return ranked.select("place", *scored.columns)
