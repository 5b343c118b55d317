"""Data profiling for the fields and character positions of batch lines.

Exploding each record into one row per field would multiply the row count by the number of fields.
Instead, each task pre-aggregates its Arrow batches and Spark sums the partial counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acopio.batch.cutting import (
    WHITESPACE,
    clean_field,
    to_code_points,
    extract_raw_fields,
)
from acopio.batch.layout import Field
from acopio.batch.records import (
    NULL_TOKENS,
    filter_record_lines,
    drop_header_and_trailer,
)
from acopio.operators.joins import lookup_join
from acopio.operators.sizing import repartition_if_small
from acopio.sources.tables import local_table

# 2^13 HyperLogLog registers give a standard error of 1.2%.
_SKETCH_BITS = 13


def _count_values(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return partial ``(part, field, value, copies)`` value counts per integer ``part`` key."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        null_values = pa.array(["", *NULL_TOKENS])
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            part_count = len(parts.dictionary)
            part_indices = parts.indices.to_numpy().astype(np.int64)
            for field_idx, raw in enumerate(
                extract_raw_fields(batch["line_text"], fields)
            ):
                encoded_values = raw.dictionary_encode()
                composite_keys, counts = pc.value_counts(
                    encoded_values.indices.to_numpy() * np.int64(part_count)
                    + part_indices
                ).flatten()
                value_idx, part_idx = np.divmod(composite_keys.to_numpy(), part_count)
                columns = {
                    "part": parts.dictionary.take(part_idx),
                    "field": np.full(len(composite_keys), field_idx, np.int32),
                    "value": clean_field(encoded_values.dictionary, null_values).take(
                        value_idx
                    ),
                    "copies": counts,
                }
                yield pa.record_batch(columns)

    return records.mapInArrow(
        count_partition, "part int, field int, value string, copies bigint"
    )


def _get_field_name(fields: Sequence[Field]) -> Column:
    return F.get(F.lit([field.name for field in fields]), F.col("field")).alias("name")


def profile_fields(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute exact null, distinct and all-digit counts, length range and top value per field."""
    records = repartition_if_small(filter_record_lines(lines, fields)).selectExpr(
        "0 AS part", "line_text"
    )
    zero_counts = lines.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "0", "int(id)", "string(NULL)", "0L"
    )
    return (
        _count_values(records, fields)
        .union(zero_counts)
        .groupBy("field", "value")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("field")
        .agg(
            F.expr("sum(IF(value IS NULL, copies, 0)) AS null_values"),
            F.count("value").alias("distinct_values"),
            F.expr(r"sum(IF(value RLIKE r'\A[0-9]+\z', copies, 0)) AS digit_values"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            F.expr(
                "min(IF(value IS NULL, NULL, struct(-copies, value))).value AS top_value"
            ),
            F.expr("max(IF(value IS NULL, 0, copies)) AS top_count"),
        )
        .select(_get_field_name(fields), "*")
        .drop("field")
    )


def estimate_field_cardinality(
    files: DataFrame, lines: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return non-null and approximate distinct counts per delivery month and field."""
    file_months = files.selectExpr(
        "file_id", "year(received_at) * 100 + month(received_at) AS part"
    )
    records = repartition_if_small(
        filter_record_lines(lines, fields), "file_id", F.expr("line_no DIV 1000")
    )
    with_month = lookup_join(records, file_months, "file_id", skew_of=lines).select(
        "part", "line_text"
    )
    # Prefix every value because the sketch ignores empty strings, which are valid values here.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "value"), _SKETCH_BITS)
    return (
        _count_values(with_month, fields)
        .groupBy("part", "field")
        .agg(
            F.expr("sum(IF(value IS NULL, 0, copies)) AS filled"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
        .select(
            F.expr(
                "format_string('%04d-%02d', part DIV 100, part % 100) AS delivery_month"
            ),
            _get_field_name(fields),
            "filled",
            "distinct_estimate",
        )
    )


def audit_positions(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Audit layout coverage against the data at each character position.

    Counts the fields covering the position, the lines long enough to reach it and the lines with
    a non-whitespace character there. ``finding`` is ``unread_data``, ``overlap``,
    ``always_blank`` or ``ok``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_non_blank = np.ones(257, bool)
        is_non_blank[[ord(char) for char in WHITESPACE]] = False
        for batch in batches:
            code_points, lengths = to_code_points(batch["line_text"])
            offsets = np.arange(len(code_points)) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            line_counts = np.bincount(offsets)
            non_blank_counts = np.bincount(
                offsets[is_non_blank[code_points]], minlength=len(line_counts)
            )
            char_pos = np.arange(1, len(line_counts) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "char_pos": char_pos,
                    "reaching": line_counts,
                    "filled": non_blank_counts,
                }
            )

    body_lines = repartition_if_small(drop_header_and_trailer(lines)).select(
        "line_text"
    )
    observed = body_lines.mapInArrow(
        count_partition, "char_pos int, reaching bigint, filled bigint"
    )
    field_coverage = np.zeros(max(field.pos_fin for field in fields), int)
    for field in fields:
        field_coverage[field.pos_ini - 1 : field.pos_fin] += 1
    declared = local_table(
        lines.sparkSession,
        enumerate(field_coverage.tolist(), 1),
        "char_pos int, fields bigint",
    )
    finding_expr = """CASE WHEN fields = 0 AND lines_filled > 0 THEN 'unread_data'
                      WHEN fields > 1 THEN 'overlap'
                      WHEN lines_filled = 0 THEN 'always_blank'
                      ELSE 'ok' END"""
    return (
        observed.unionByName(declared, allowMissingColumns=True)
        .fillna(0)
        .groupBy("char_pos")
        .agg(
            F.sum("fields").alias("fields"),
            F.sum("reaching").alias("lines_reaching"),
            F.sum("filled").alias("lines_filled"),
        )
        .withColumn("finding", F.expr(finding_expr))
    )
