"""Parse the raw lines of batch files into records with one string value per field."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from acopio.batch.cutting import (
    WHITESPACE,
    clean_field,
    extract_raw_fields,
    slice_batches,
)
from acopio.batch.layout import Field
from acopio.functions.text import quoted
from acopio.operators.joins import lookup_join, sparse_lookup_join
from acopio.operators.sizing import is_small, repartition_if_small
from acopio.sources.scratch import materialize

# Strings parsed as null. These are the pandas defaults, which users of these files expect.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

LINE_KEY = ["file_id", "line_no"]


def get_file_bounds(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number for each ``file_id``."""
    return lines.groupBy("file_id").agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )


def drop_header_and_trailer(
    df: DataFrame, all_lines: DataFrame | None = None
) -> DataFrame:
    """Drop each file's first and last line (header and trailer), regardless of content.

    If ``df`` has already been filtered or projected, pass the full table as ``all_lines``; only
    its key columns are read. With too many files to broadcast, only candidate header and trailer
    rows are shuffled. The join key is file and line number, so large files do not cause skew.
    """
    boundary_keys = get_file_bounds(df if all_lines is None else all_lines).select(
        "file_id", F.explode(F.array("first", "last")).alias("line_no")
    )
    boundary_keys = (
        boundary_keys if is_small(boundary_keys) else materialize(boundary_keys)
    )
    return sparse_lookup_join(
        df, boundary_keys, LINE_KEY, "left_anti", skew_of=boundary_keys
    )


def has_content(fields: Sequence[Field]) -> Column:
    """Check whether ``line_text`` has a non-whitespace character in any field."""
    spans: list[list[int]] = []
    for field in sorted(fields, key=lambda field: field.pos_ini):
        if spans and field.pos_ini <= spans[-1][1] + 1:
            spans[-1][1] = max(spans[-1][1], field.pos_fin)
        else:
            spans.append([field.pos_ini, field.pos_fin])
    offset_pattern = "|".join(f".{{{start - 1},{end - 1}}}?" for start, end in spans)
    return F.col("line_text").rlike(f"(?s)^(?:{offset_pattern})[^{WHITESPACE}]")


def filter_record_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Keep record lines, dropping headers, trailers and lines where every field is blank."""
    return drop_header_and_trailer(lines).where(has_content(fields))


def filter_file_records(
    numbered_lines: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Filter like ``filter_record_lines``, using the ``line_count`` of lines read from files."""
    return numbered_lines.where("line_no > 1 AND line_no < line_count").where(
        has_content(fields)
    )


def parse_fields(
    records: DataFrame,
    fields: Sequence[Field],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace ``line_text`` with one trimmed string column per field, preserving leading zeros.

    A field is null if it is empty or one of ``null_tokens`` after trimming spaces and tabs.
    """
    passthrough_schema = records.drop("line_text").schema
    schema = StructType(
        [
            *passthrough_schema,
            *(StructField(field.name, StringType()) for field in fields),
        ]
    )
    passthrough_cols = passthrough_schema.names
    output_cols = schema.names

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        null_values = pa.array(["", *null_tokens])
        for batch in slice_batches(batches):
            values = [
                clean_field(raw, null_values)
                for raw in extract_raw_fields(batch["line_text"], fields)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *values], output_cols
            )

    return records.mapInArrow(parse_partition, schema)


def parse_records(
    lines: DataFrame, fields: Sequence[Field], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse records into a wide table of ``file_id``, ``line_no`` and a string column per field."""
    return parse_fields(
        repartition_if_small(filter_record_lines(lines, fields)), fields, null_tokens
    )


def fields_to_array(fields: Sequence[Field]) -> Column:
    """Combine the columns produced by ``parse_fields`` into an array, in layout order."""
    return F.expr(f"array({', '.join(quoted(field.name) for field in fields)})")


def concat_values(values: Column | str) -> Column:
    """Concatenate values with ``|`` for display and comparison; nulls become empty strings."""
    return F.array_join(values, "|", "").alias("joined")


def build_wide_schema(prefix_ddl: str, fields: Sequence[Field]) -> str:
    """Build the DDL schema of a records table: ``prefix_ddl``, then a string column per field."""
    return ", ".join(
        [prefix_ddl, *(f"{quoted(field.name)} string" for field in fields)]
    )


def extract_values(
    lines: DataFrame, fields: Sequence[Field], null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(file_id, line_no, name, value)`` row per record and field.

    Without null tokens, codes such as ``NA`` are preserved as strings.
    """
    return _unpivot_fields(parse_records(lines, fields, null_tokens), fields)


def extract_header_trailer_values(
    lines: DataFrame, header_fields: Sequence[Field], trailer_fields: Sequence[Field]
) -> DataFrame:
    """Parse headers and trailers with their own layouts, returning one row per ``part`` and field.

    ``part`` is ``header`` for a file's first line and ``trailer`` for its last; a single-line file
    has no trailer. ``genuine`` flags whether the line has the expected ``HD`` or ``TR`` prefix,
    since either record can be missing from a file.
    """
    file_bounds = materialize(get_file_bounds(lines))
    parts = []
    for part, prefix, fields, keys in (
        ("header", "HD", header_fields, file_bounds.select("file_id", "first")),
        (
            "trailer",
            "TR",
            trailer_fields,
            file_bounds.where("last > first").select("file_id", "last"),
        ),
    ):
        boundary_lines = lookup_join(lines, keys.toDF(*LINE_KEY), LINE_KEY).withColumns(
            {"part": F.lit(part), "genuine": F.col("line_text").startswith(prefix)}
        )
        parts.append(
            _unpivot_fields(
                parse_fields(boundary_lines, fields, ()), fields, "part", "genuine"
            )
        )
    return parts[0].unionByName(parts[1]).drop("line_no")


def _unpivot_fields(
    wide_df: DataFrame, fields: Sequence[Field], *extra_id_cols: str
) -> DataFrame:
    value_cols = [quoted(field.name) for field in fields]
    return wide_df.unpivot([*LINE_KEY, *extra_id_cols], value_cols, "name", "value")
