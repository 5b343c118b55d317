"""Layout inference for fixed-width files whose layout workbook is missing.

Field boundaries are inferred from character bigram counts over all lines. Lines are treated as
right-padded with spaces, so it does not matter whether senders pad or trim. The counts have a
fixed size per position, and windows run only over the positions of a single record type.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.batch.cutting import WHITESPACE, to_code_points
from acopio.batch.layout import HEADING_ROWS
from acopio.batch.records import get_file_bounds
from acopio.operators.joins import lookup_join
from acopio.operators.sizing import repartition_if_small
from acopio.sources.scratch import materialize

# Space, each digit and each uppercase letter get their own symbol; the rest share three buckets.
_DISTINCT_CHARS = " " + string.digits + string.ascii_uppercase
_LOWER_CASE, _SIGN, _OTHER = range(len(_DISTINCT_CHARS), len(_DISTINCT_CHARS) + 3)
_PAST_END = _OTHER + 1
_NUM_SYMBOLS = _PAST_END + 1

# Field-start predicates in priority order, over the columns of ``_compute_position_stats``.
_BOUNDARY_RULES = {
    "line_start": "char_pos = 1",
    # Most lines end here; later positions come from a few overlong lines.
    "overflow": "reached < 0.05 AND reached_before > 0.5",
    # The fill rate declines gradually across padded text but drops abruptly at unused space.
    "unused_space": "NOT used AND filled_before > 0.1 AND NOT tapering",
    # Values are left-aligned, so outside free text a non-space after a space starts a new field.
    "after_padding": "used AND starts > 0.02 AND dependence < 0.5 AND lower_case < 0.1",
    "type_change": "used AND type_changes > 0.5 * filled AND NOT prefixed",
    # Numbers are zero-padded, so a high-entropy digit before a constant run ends a number.
    "after_number": "used AND digits > 0.9 * filled AND entropy_before > 1.5 AND steady_run",
    "independent": "used AND dependence < 0.45 AND least(entropy, entropy_before) > 0.2 "
    "AND NOT counting",
}


def _encode_symbol(character: str) -> int:
    if character in WHITESPACE:
        return 0
    if character in _DISTINCT_CHARS:
        return _DISTINCT_CHARS.index(character)
    if character.islower():
        return _LOWER_CASE
    return _SIGN if character in "+-" else _OTHER


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count symbol bigrams per batch, sheet and position, treating end of line as a symbol."""
    symbols = np.array(
        [*(_encode_symbol(chr(code)) for code in range(256)), _OTHER], np.int16
    )
    for batch in batches:
        for sheet in batch["sheet"].unique().to_pylist():
            codes, lengths = to_code_points(
                batch["line_text"].filter(pc.equal(batch["sheet"], sheet))
            )
            current = np.insert(symbols[codes], np.cumsum(lengths), _PAST_END)
            line_starts = np.cumsum(lengths + 1) - (lengths + 1)
            position = np.arange(len(current)) - np.repeat(line_starts, lengths + 1)
            previous = np.roll(current, 1) * (position > 0)
            keys = (position * _NUM_SYMBOLS + previous) * _NUM_SYMBOLS + current
            keys, counts = np.unique(keys, return_counts=True)
            columns = {
                "sheet": pa.repeat(sheet, len(keys)),
                "char_pos": keys // _NUM_SYMBOLS**2 + 1,
                "before": keys // _NUM_SYMBOLS % _NUM_SYMBOLS,
                "here": keys % _NUM_SYMBOLS,
                "lines": counts,
            }
            yield pa.record_batch(columns)


def _aggregate_bigram_counts(lines: DataFrame) -> DataFrame:
    """Sum bigram counts per position for ``Header``, ``Body`` and ``Tail`` lines.

    Every line is counted at each position of its sheet's longest line; ``within`` indicates whether
    the lines reach the position. Lines that ended earlier are not shuffled per position: their
    count is derived by subtraction from the total at the first position.
    """
    labeled_lines = lookup_join(
        repartition_if_small(lines), get_file_bounds(lines), "file_id", skew_of=lines
    ).selectExpr(
        "CASE line_no WHEN first THEN 'Header' WHEN last THEN 'Tail' ELSE 'Body' END AS sheet",
        "line_text",
    )
    bigram_counts = materialize(
        labeled_lines.mapInArrow(
            _count_bigrams,
            "sheet string, char_pos long, before long, here long, lines long",
        )
        .withColumn("within", F.col("here") != _PAST_END)
        .groupBy(
            "sheet",
            "char_pos",
            "before",
            F.expr("IF(within, here, 0) AS here"),
            "within",
        )
        .agg(F.sum("lines").alias("lines"))
    )
    padding_counts = (
        bigram_counts.groupBy("sheet", "char_pos")
        .agg(F.sum("lines").alias("seen"))
        .selectExpr(
            "sheet",
            "char_pos",
            "0",
            "0",
            "false",
            "max(seen) OVER (PARTITION BY sheet) - seen",
        )
    )
    return bigram_counts.union(padding_counts).where("lines > 0")


def _compute_position_stats(lines: DataFrame) -> DataFrame:
    """Return one row per sheet and position, with fractions of lines and entropies in bits."""
    position_key = ["sheet", "char_pos"]
    counts = _aggregate_bigram_counts(lines)

    def count_lines_by(*symbol_cols: str):
        return F.sum("lines").over(Window.partitionBy(*position_key, *symbol_cols))

    def is_digit(symbol_col: str) -> str:
        return f"({symbol_col} BETWEEN 1 AND 10)"

    predicates = {
        "reached": "within",
        "filled": "here > 0",
        "filled_before": "before > 0",
        "letters_before": f"before BETWEEN 11 AND {_LOWER_CASE}",
        "starts": "before = 0 AND here > 0",
        "digits": is_digit("here"),
        "signs": f"here = {_SIGN}",
        "lower_case": f"before = {_LOWER_CASE}",
        "both_digits": f"{is_digit('before')} AND {is_digit('here')}",
        "type_changes": f"before > 0 AND here > 0 AND {is_digit('before')} != {is_digit('here')}",
    }
    stats = (
        counts.withColumn("total", count_lines_by())
        .withColumns(
            {
                "p": F.col("lines") / F.col("total"),
                "p_before": count_lines_by("before") / F.col("total"),
                "p_here": count_lines_by("here") / F.col("total"),
            }
        )
        .groupBy(*position_key)
        .agg(
            *(
                F.expr(f"sum(IF({predicate}, p, 0)) AS {name}")
                for name, predicate in predicates.items()
            ),
            F.expr("-sum(p * log2(p_here)) AS entropy"),
            F.expr("-sum(p * log2(p_before)) AS entropy_before"),
            F.expr("sum(p * log2(p / p_before / p_here)) AS information"),
        )
        .where("reached > 0")
    )
    over_clause = "OVER (PARTITION BY sheet ORDER BY char_pos)"
    return stats.selectExpr(
        "*",
        "filled > 0.05 AS used",
        f"lag(reached) {over_clause} AS reached_before",
        "information / greatest(least(entropy, entropy_before), 1e-9) AS dependence",
        f"entropy < 0.1 AND lead(entropy) {over_clause} < 0.1 AS steady_run",
        f"filled_before < 0.9 * lag(filled_before) {over_clause} "
        f"AND lag(starts) {over_clause} < 0.01 AS tapering",
        # A single constant letter or sign before digits is a prefix within the same field.
        f"entropy_before < 0.5 AND digits > 0.9 AND lag(letters_before) {over_clause} < 0.5 AS prefixed",
        # The low-order digits of a single number are independent of each other.
        "both_digits > 0.5 * filled AND greatest(entropy, entropy_before) > 2.4 AS counting",
    )


def infer_layout(lines: DataFrame) -> DataFrame:
    """Infer fields for the header, body and trailer lines, covering each without gaps.

    The result has the layout workbook columns that the jobs require, so it can be used directly as
    a layout. ``evidence`` names the boundary rule that started the field, and ``filled_share`` is
    the fraction of lines in which it is non-blank. Adjacent constant fields cannot be separated.
    """
    cases = " ".join(
        f"WHEN {rule} THEN '{name}'" for name, rule in _BOUNDARY_RULES.items()
    )
    sheet_window = Window.partitionBy("sheet").orderBy("char_pos")
    return (
        _compute_position_stats(lines)
        .withColumn("evidence", F.expr(f"CASE {cases} END"))
        .withColumn("field_no", F.count("evidence").over(sheet_window))
        .groupBy("sheet", "field_no")
        .agg(
            F.expr("int(min(char_pos)) AS pos_ini"),
            F.expr("int(max(char_pos)) AS pos_fin"),
            F.expr("int(count(*)) AS longitud"),
            F.expr("sum(digits + signs) > 0.97 * sum(filled) AS numeric"),
            F.expr("min_by(signs > 0.5 * filled, char_pos) AS signed"),
            F.expr("round(max(filled), 4) AS filled_share"),
            F.max("evidence").alias("evidence"),
        )
        .selectExpr(
            "sheet",
            f"int(field_no + {HEADING_ROWS}) AS row_no",
            "string(field_no) AS elm",
            "concat(IF(numeric, IF(signed, 'S9', '9'), 'X'), '(', "
            "longitud - int(numeric AND signed), ')') AS formato",
            "IF(numeric, 'N', 'A') AS tipo",
            "pos_ini",
            "pos_fin",
            "longitud",
            "filled_share",
            "evidence",
        )
    )
