"""File-level completeness, consistency and duplicate checks on deliveries.

A single backlog file can contain a large share of all lines, so to avoid skew no check shuffles a
whole file to one task. Lines are partially aggregated or processed in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.batch.layout import Field
from acopio.batch.records import get_file_bounds, has_content
from acopio.batch.transactions import parse_detail_cents, is_detail
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import with_lag
from acopio.sources.outputs import write_table
from acopio.sources.scratch import materialize

RECORD_LENGTH = 680
_TRAILER_PATTERN = r"^TR[0-9]{9}[+-][0-9]{17}"
_LINES_PER_BLOCK = 100_000


def build_file_report(
    files: DataFrame,
    lines: DataFrame,
    fields: Sequence[Field],
    record_length: int = RECORD_LENGTH,
) -> DataFrame:
    """Count each file's lines, records, blank lines and records of the wrong length or type.

    Needs only one scan: each category is counted over all lines, then the first and last lines
    are subtracted if they match it.
    """
    predicates = {
        "records": "content",
        "blank_lines": "NOT content",
        "short_records": f"content AND chars < {record_length}",
        "long_records": f"content AND chars > {record_length}",
        "stray_records": "content AND NOT detail",
    }
    body_counts = (
        F.expr(
            f"greatest(0, count_if({predicate}) - int(min_by({predicate}, line_no)) "
            f"- int(max_by({predicate}, line_no))) AS {name}"
        )
        for name, predicate in predicates.items()
    )
    file_counts = (
        lines.withColumns(
            {
                "content": has_content(fields),
                "chars": F.length("line_text"),
                "detail": is_detail(),
            }
        )
        .groupBy("file_id")
        .agg(F.count("*").alias("line_count"), *body_counts)
    )
    report = files.select("file_id", "file_name").join(file_counts, "file_id", "left")
    return report.fillna(0, ["line_count", *predicates])


def check_control_totals(lines: DataFrame) -> DataFrame:
    """Reconcile each file's detail records against the count and total in its trailer.

    The trailer is the last line with a non-space character. ``status`` is the first that applies of
    ``no_header``, ``no_trailer``, ``count_differs`` and ``amount_differs``, otherwise ``balanced``.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    is_trailer = text.rlike(_TRAILER_PATTERN)
    parsed = lines.select(
        "file_id",
        "line_no",
        is_detail().alias("detail"),
        F.when(is_detail(), parse_detail_cents()).alias("cents"),
        text.startswith("HD").alias("header"),
        F.when(text.rlike("[^ ]"), line_no).alias("filled_line"),
        F.when(is_trailer, F.substring(text, 3, 9).cast("bigint")).alias(
            "stated_count"
        ),
        F.when(is_trailer, F.substring(text, 12, 18).cast("bigint")).alias(
            "stated_cents"
        ),
    )
    totals = parsed.groupBy("file_id").agg(
        F.count_if("detail").alias("detail_count"),
        F.expr("coalesce(sum(cents), 0) AS detail_cents"),
        F.max_by("stated_count", "filled_line").alias("stated_count"),
        F.max_by("stated_cents", "filled_line").alias("stated_cents"),
        F.min_by("header", "line_no").alias("has_header"),
    )
    status = """CASE WHEN NOT has_header THEN 'no_header'
                     WHEN stated_count IS NULL THEN 'no_trailer'
                     WHEN stated_count != detail_count THEN 'count_differs'
                     WHEN stated_cents != detail_cents THEN 'amount_differs'
                     ELSE 'balanced' END"""
    return totals.withColumn("status", F.expr(status)).drop("has_header")


def quarantine_unbalanced_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """List unbalanced files in ``held_back_files`` and return ``check_control_totals`` for all."""
    totals = materialize(check_control_totals(lines))
    write_table(totals.where("status != 'balanced'"), output_dir, "held_back_files")
    return totals


def find_sequence_gaps(lines: DataFrame) -> DataFrame:
    """Return the ranges of sequence numbers that are ``missing`` or ``repeated`` in each file.

    Uses a sweep line: each detail record emits +1 at its sequence number and -1 at the next. These
    cancel within a consecutive run, so the per-file window sees only the points where the
    occurrence count changes: a few rows per error, regardless of file size.
    """
    sequence_numbers = lines.where(
        F.col("line_text").rlike("^DT(?!0000000)[0-9]{7}")
    ).selectExpr("file_id", "try_cast(substring(line_text, 3, 7) AS bigint) AS seq")
    deltas = (
        sequence_numbers.selectExpr(
            "file_id", "stack(2, seq, 1, seq + 1, -1) AS (point, change)"
        )
        .groupBy("file_id", "point")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    # Each point ends the interval that starts at the previous point, or at 1 for the first.
    file_window = Window.partitionBy("file_id").orderBy("point")
    intervals = deltas.select(
        "file_id",
        "point",
        F.lag("point", 1, 1).over(file_window).alias("first_seq"),
        (F.sum("change").over(file_window) - F.col("change")).alias("copies"),
    ).withColumn("kind", F.least("copies", F.lit(2)))
    is_range_start = F.col("kind") != F.lag("kind", 1, -1).over(file_window)
    return (
        intervals.withColumn("begins_range", is_range_start)
        .withColumn("range", F.count_if("begins_range").over(file_window))
        .where("kind != 1 AND point > first_seq")
        .groupBy("file_id", "range")
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.expr("max(point) - 1 AS last_seq"),
            F.expr("IF(max(kind) = 0, 'missing', 'repeated') AS problem"),
            F.expr("sum(copies * (point - first_seq)) AS line_count"),
        )
        .drop("range")
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files that repeat an earlier file's lines in order, each with the earliest such file.

    Contents are compared by line count and a 192-bit fingerprint, so no text is shuffled. Each
    line's SHA-256 digest is hashed with the line's ordinal, and the results are combined with an
    order-independent XOR.
    """
    digests = lines.select(
        "file_id", "line_no", F.unhex(F.sha2("line_text", 256)).alias("digest")
    )
    hash_cols = [f"lane_{i}" for i in range(3)]
    content_key = ["line_count", *hash_cols]
    fingerprints = materialize(
        _with_ordinal(digests)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.expr(f"bit_xor(xxhash64('{name}', ordinal, digest)) AS {name}")
                for name in hash_cols
            ),
        )
        .join(files.select("file_id", "file_name"), "file_id")
    )
    originals = (
        fingerprints.groupBy(*content_key)
        .agg(
            F.min("file_id").alias("original_file_id"),
            F.min_by("file_name", "file_id").alias("original_name"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        lookup_join(fingerprints, originals, content_key)
        .where("file_id != original_file_id")
        .selectExpr(
            "file_id",
            "original_file_id",
            "file_name = original_name AS same_name",
            "line_count",
        )
    )


def _with_ordinal(lines: DataFrame) -> DataFrame:
    """Add a consecutive 1-based ``ordinal`` per file, computed in blocks of line numbers."""
    block_key = ["file_id", "block"]
    lines = lines.withColumn("block", F.expr(f"line_no DIV {_LINES_PER_BLOCK}"))
    running_count = F.sum("count").over(Window.partitionBy("file_id").orderBy("block"))
    block_sizes = lines.groupBy(*block_key).count()
    offsets = block_sizes.select(
        *block_key, (running_count - F.col("count")).alias("earlier")
    )
    row_in_block = F.row_number().over(
        Window.partitionBy(*block_key).orderBy("line_no")
    )
    return lines.join(offsets, block_key).withColumn(
        "ordinal", F.col("earlier") + row_in_block
    )


def diff_redeliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return body lines whose occurrence count differs from the previous file of the same name.

    Only files with multiple versions are compared. Each is the new side of one comparison, the
    old side of the next, or both.
    """
    version_pairs = with_lag(
        files.select("file_name", "file_id"),
        ["file_name"],
        ["file_id"],
        previous="file_id",
    ).where("previous IS NOT NULL")
    diff_sides = materialize(
        version_pairs.selectExpr(
            "file_id AS delivery",
            "previous",
            "stack(2, file_id, true, previous, false) AS (file_id, is_new)",
        ).join(get_file_bounds(lines), "file_id")
    )
    return (
        lookup_join(lines, diff_sides, "file_id")
        .where("line_no > first AND line_no < last")
        .groupBy(
            F.col("delivery").alias("file_id"),
            "line_text",
            F.col("previous").alias("previous_file_id"),
        )
        .agg(
            F.expr("count_if(NOT is_new) AS copies_before"),
            F.expr("count_if(is_new) AS copies_now"),
        )
        .where("copies_before != copies_now")
    )
