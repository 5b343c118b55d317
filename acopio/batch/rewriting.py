"""Write cleaned records as normalized fixed-width files with matching control totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.batch.cutting import clean_field, extract_raw_fields
from acopio.batch.layout import Field
from acopio.batch.records import NULL_TOKENS, filter_record_lines
from acopio.batch.transactions import parse_detail_cents, is_detail
from acopio.operators.sizing import repartition_if_small
from acopio.sources.latin1 import (
    number_lines,
    read_lines,
    deterministic_splits,
    store_lines,
    write_lines,
)
from acopio.sources.outputs import replacing
from acopio.sources.scratch import materialize, scratch_scope

OUTPUT_NAME = "batches"


def write_fixed_width(
    lines: DataFrame, fields: Sequence[Field], output_dir: str
) -> str:
    """Write each batch's cleaned records with a new header and trailer; return the output path.

    Each batch, regardless of size, becomes one Latin-1 file in ``batches/file_id=<id>``. Parsing
    and aggregation are distributed; only the sorted write of each file runs in a single task.
    """
    spark = lines.sparkSession
    with scratch_scope(spark), replacing(spark, output_dir, OUTPUT_NAME) as staging_dir:
        body_lines = materialize(
            _realign_fields(filter_record_lines(lines, fields), fields)
        )
        output_lines = _add_header_and_trailer(
            body_lines, max(field.pos_fin for field in fields)
        )
        write_lines(output_lines, staging_dir, ["file_id"], "line_no")
    return f"{output_dir}/{OUTPUT_NAME}"


def _add_header_and_trailer(body_lines: DataFrame, record_width: int) -> DataFrame:
    """Add a header and a trailer with control totals to each file."""
    file_stats = body_lines.groupBy("file_id").agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        F.count_if(is_detail()).alias("details"),
        F.coalesce(F.sum(F.when(is_detail(), parse_detail_cents())), F.lit(0)).alias(
            "cents"
        ),
    )

    def build_line(line_no_expr: str, text: Column) -> Column:
        padded = F.rpad(
            text, F.greatest(F.length(text), F.lit(record_width)), F.lit(" ")
        )
        return F.struct(
            F.expr(line_no_expr).alias("line_no"), padded.alias("line_text")
        )

    header = build_line("first - 1", F.lit("HD"))
    trailer = build_line(
        "last + 1", F.format_string("TR%09d%+018d", "details", "cents")
    )
    return body_lines.unionByName(
        file_stats.select("file_id", F.inline(F.array(header, trailer)))
    )


def read_fixed_width(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of ``write_fixed_width`` as ``(file_id, line_no, line_text)`` rows."""
    file_id = F.regexp_extract("path", r"file_id=(-?[0-9]+)/[^/]*$", 1).cast("bigint")
    with deterministic_splits(spark):
        lines = store_lines(read_lines(spark, input_dir, numbered=False))
    return number_lines(lines).select(file_id.alias("file_id"), "line_no", "line_text")


def _realign_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Rebuild ``line_text`` with each cleaned value left-aligned in its field."""
    field_idx_by_pos: list[int | None] = [None] * max(field.pos_fin for field in fields)
    for field_idx, field in enumerate(fields):
        field_idx_by_pos[field.pos_ini - 1 : field.pos_fin] = [field_idx] * (
            field.pos_fin - field.pos_ini + 1
        )
    # Split the line into segments of one field or filler. Later fields take precedence on overlap.
    segments, position = [], 1
    for field_idx, run in groupby(field_idx_by_pos):
        length = len(list(run))
        segments.append((field_idx, position, length))
        position += length

    def render_segment(
        values: list[pa.Array], field_idx: int | None, start: int, length: int
    ):
        if field_idx is None:
            return " " * length
        field = fields[field_idx]
        value = values[field_idx]
        if length <= field.pos_fin - field.pos_ini:
            offset = start - field.pos_ini
            value = pc.utf8_slice_codeunits(value, offset, offset + length)
        return pc.utf8_rpad(value.fill_null(""), length)

    def realign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        null_values = pa.array(["", *NULL_TOKENS])
        for batch in batches:
            values = [
                clean_field(raw, null_values)
                for raw in extract_raw_fields(batch["line_text"], fields)
            ]
            text = pc.binary_join_element_wise(
                *(render_segment(values, *segment) for segment in segments), ""
            )
            yield batch.drop_columns("line_text").append_column("line_text", text)

    records = records.select("file_id", "line_no", "line_text")
    return repartition_if_small(records).mapInArrow(realign_partition, records.schema)
