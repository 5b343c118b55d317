from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acopio.functions.calendar import (
    epoch_seconds,
    hour_start,
    parse_compact_time,
    parse_iso_date,
)
from acopio.functions.money import average_money, to_money
from acopio.functions.text import fold_spelling, latin1_line, path_key
from acopio.sources.tables import local_table


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input to its expected value."""

    def assert_cases(column_fn, data_type: str, cases: dict):
        input_df = local_table(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        results = input_df.select(column_fn(F.col("value"))).collect()
        assert [row[0] for row in results] == list(cases.values())

    return assert_cases


def test_to_money_rounds_half_up_and_nulls_non_finite_values(check):
    check(
        to_money,
        "double",
        {
            1.005: Decimal("1.01"),
            -2.675: Decimal("-2.68"),
            0.004999: Decimal("0.00"),
            1e20: Decimal(10**20),
            float("nan"): None,
            float("-inf"): None,
            None: None,
        },
    )


def test_average_money_rounds_once_half_away_from_zero(spark):
    cases = [
        ("120.00", 24001, "0.00"),
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("10.00", 3, "3.33"),
        ("123456789012345678901234.55", 10, "12345678901234567890123.46"),
    ]
    rows = [(Decimal(total), count) for total, count, _ in cases] + [
        (None, 3),
        (Decimal(1), 0),
    ]
    totals = local_table(spark, rows, "total decimal(38,2), n bigint")
    averages = [
        row[0] for row in totals.select(average_money(totals.total, totals.n)).collect()
    ]
    assert averages == [Decimal(average) for *_, average in cases] + [None, None]


def test_parse_iso_date_requires_valid_date_and_exact_format(check):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        "2024-02-29T00",
        "0000-01-01",
        "2024",
    ]
    check(
        parse_iso_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_compact_time_requires_valid_timestamp_and_exact_format(check):
    invalid = [
        "20240229235960",
        "20240229240000",
        "20230229000000",
        "2024022923595",
        "２" * 14,
    ]
    valid = {"20240229235959": datetime(2024, 2, 29, 23, 59, 59)}
    check(parse_compact_time, "string", {**valid, **dict.fromkeys(invalid)})


def test_timestamps_in_session_dst_gap_are_not_shifted(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 5)
    check(hour_start, "timestamp_ntz", {dst_gap_time: datetime(2025, 3, 9, 2)})
    seconds = (dst_gap_time - datetime(1970, 1, 1)).total_seconds()
    check(epoch_seconds, "timestamp_ntz", {dst_gap_time: seconds})


def test_path_key_preserves_unicode_letters(check):
    check(
        path_key,
        "string",
        {"música/r&b": "música_r_b", "ω-1_é": "ω-1_é", "../😀": "____"},
    )


def test_latin1_line_replaces_only_line_breaks_and_unencodable_characters(check):
    cases = {"ñ\t\x85ÿ": "ñ\t\x85ÿ", "a\r\nb": "a??b", "€😀": "??", "a\n": "a?"}
    check(latin1_line, "string", cases)


def test_fold_spelling_normalizes_case_accents_and_whitespace(check):
    cases = {"  PEÑA   José ": "pena jose", "Peña": "pena", None: None}
    check(fold_spelling, "string", cases)
