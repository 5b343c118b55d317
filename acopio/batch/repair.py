"""Repair records sent as UTF-8, whose fields are misaligned when decoded as Latin-1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.batch.layout import Field
from acopio.batch.records import (
    LINE_KEY,
    parse_fields,
    fields_to_array,
    filter_record_lines,
)
from acopio.operators.joins import lookup_join
from acopio.operators.sizing import repartition_if_small
from acopio.session import run_in_parallel
from acopio.sources.latin1 import ENCODING
from acopio.sources.outputs import replacing_together

REPAIRED_RECORDS_TABLE = "mended_records"
REVIEW_LINES_TABLE = "review_lines"


def classify_encoding(records: DataFrame, record_width: int) -> DataFrame:
    """Add each line's encoding ``status`` and a ``mended`` column with the text to parse.

    A non-ASCII line whose Latin-1 bytes are valid UTF-8 is ``repaired`` if it decodes to exactly
    ``record_width`` characters, and ``suspect`` otherwise. All other lines are ``unchanged``.
    """
    line = F.col("line_text")
    is_non_ascii_latin1 = (F.octet_length(line) > F.length(line)) & line.rlike(
        r"\A[\x00-\xFF]*\z"
    )
    decoded = F.when(
        is_non_ascii_latin1,
        F.try_validate_utf8(F.encode(line, ENCODING).cast("string")),
    )
    status_expr = f"""CASE WHEN decoded IS NULL THEN 'unchanged'
                      WHEN length(decoded) = {record_width} THEN 'repaired' ELSE 'suspect' END"""
    return (
        records.withColumn("decoded", decoded)
        .withColumn("status", F.expr(status_expr))
        .withColumn("mended", F.expr("IF(status = 'repaired', decoded, line_text)"))
        .drop("decoded")
    )


def repair_encoding(
    lines: DataFrame, fields: Sequence[Field], output_dir: str
) -> DataFrame:
    """Repair encodings and publish the wide ``mended_records`` table with ``review_lines``.

    The review table holds the original text of repaired and suspect lines, with their ``status``
    and ``fields_changed`` count. Returns the stored records with those two columns added.
    """
    spark = lines.sparkSession
    classified = classify_encoding(
        repartition_if_small(filter_record_lines(lines, fields)),
        max(f.pos_fin for f in fields),
    )
    repaired = parse_fields(
        classified.select(*LINE_KEY, F.col("mended").alias("line_text")), fields
    )
    review_lines = _with_changed_field_count(
        classified.where("status != 'unchanged'"), fields
    )
    with replacing_together(spark, output_dir) as staging_dir:
        run_in_parallel(
            spark,
            lambda: repaired.write.parquet(f"{staging_dir}/{REPAIRED_RECORDS_TABLE}"),
            lambda: review_lines.write.parquet(f"{staging_dir}/{REVIEW_LINES_TABLE}"),
        )
    stored_records = spark.read.schema(repaired.schema).parquet(
        f"{output_dir}/{REPAIRED_RECORDS_TABLE}"
    )
    stored_review = spark.read.schema(review_lines.schema).parquet(
        f"{output_dir}/{REVIEW_LINES_TABLE}"
    )
    classified = lookup_join(
        stored_records, stored_review.drop("line_text"), LINE_KEY, "left"
    )
    return classified.fillna({"status": "unchanged", "fields_changed": 0})


def _with_changed_field_count(
    flagged_lines: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Parse the original and repaired text of each line and count the fields that differ."""
    group_cols = [*LINE_KEY, "status", "delivered"]
    line_versions = flagged_lines.withColumnRenamed("line_text", "delivered").select(
        *group_cols, F.explode(F.array("delivered", "mended")).alias("line_text")
    )
    mismatches_expr = "filter(zip_with(readings[0], readings[1], (a, b) -> a <=> b), same -> NOT same)"
    return (
        parse_fields(line_versions, fields)
        .groupBy(*group_cols)
        .agg(F.collect_list(fields_to_array(fields)).alias("readings"))
        .selectExpr(
            *LINE_KEY,
            "status",
            f"size({mismatches_expr}) AS fields_changed",
            "delivered AS line_text",
        )
    )
