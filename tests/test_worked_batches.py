"""Tests for the batch queries using small synthetic files and hand-computed expected rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from acopio.batch.closing import close_months
from acopio.sources.store import Snapshot, Transaction
from tests.support import (
    NOON,
    assert_same_rows,
    make_batch_lines,
    make_detail_line,
    make_batch_with_header_and_trailer,
    layout,
    run_named_queries,
    make_table,
    write_tables,
)

TEXT_TABLES = {
    "batch_files": [(n, name, NOON, "LF", True) for n, name in enumerate("abac", 1)],
    "batch_lines": [
        *make_batch_lines(1, "HD1", "DT07", "DT07", "DTNA x", "TR3"),
        *make_batch_lines(2, "HD1", "DT07", "DT07", "DTNA x", "TR3", step=10),
        *make_batch_lines(3, "DT09", "DT07", " ", "TR1", ""),
    ],
    "layout_rows": [
        *layout(("1", 1, 2), ("2", 3, 4), ("3", 4, 4), ("4", 5, 5)),
        *layout(("1", 3, 4), ("2", 6, 9), sheet="Extract"),
        *layout(("1", 3, 3), sheet="Header"),
        *layout(("1", 3, 3), sheet="Tail"),
    ],
}
EXPECTED_TEXT_RESULTS = {
    "batch_custom_extract": [
        *(
            (1, line, "campo_1", value)
            for line, value in [(2, "07"), (3, "07"), (4, "NA")]
        ),
        *(
            (1, line, "campo_2", value)
            for line, value in [(2, None), (3, None), (4, "x")]
        ),
        *(
            (2, line, "campo_1", value)
            for line, value in [(11, "07"), (21, "07"), (31, "NA")]
        ),
        *(
            (2, line, "campo_2", value)
            for line, value in [(11, None), (21, None), (31, "x")]
        ),
        (3, 2, "campo_1", "07"),
        (3, 2, "campo_2", None),
        (3, 4, "campo_1", "1"),
        (3, 4, "campo_2", None),
    ],
    "batch_file_report": [
        (1, "a", 5, 3, 0, 3, 0, 0),
        (2, "b", 5, 3, 0, 3, 0, 0),
        (3, "a", 5, 2, 1, 2, 0, 1),
        (4, "c", 0, 0, 0, 0, 0, 0),
    ],
    "layout_position_audit": [
        (1, 1, 9, 8, "ok"),
        (2, 1, 8, 8, "ok"),
        (3, 1, 8, 8, "ok"),
        (4, 2, 7, 7, "overlap"),
        (5, 1, 2, 0, "always_blank"),
        (6, 0, 2, 2, "unread_data"),
    ],
    "batch_field_profile": [
        ("campo_1", 0, 2, 0, 2, 2, "DT", 7),
        ("campo_2", 2, 2, 6, 1, 2, "07", 5),
        ("campo_3", 1, 2, 5, 1, 1, "7", 5),
        ("campo_4", 8, 0, 0, None, None, None, 0),
    ],
    "batch_resent_files": [(2, 1, False, 5)],
    "batch_redelivery_diff": [
        (3, "DT07", 1, 2, 1),
        (3, "DTNA x", 1, 1, 0),
        (3, " ", 1, 0, 1),
        (3, "TR1", 1, 0, 1),
    ],
    "batch_header_trailer_values": [
        *((file_id, "header", True, "campo_1", "1") for file_id in (1, 2)),
        *((file_id, "trailer", True, "campo_1", "3") for file_id in (1, 2)),
        (3, "header", False, "campo_1", "0"),
        (3, "trailer", False, "campo_1", None),
    ],
}

# The second file arrives one second before the January close cutoff; the third just misses it.
RECEIVED_TIMESTAMPS = [
    datetime(2025, 1, 31),
    datetime(2025, 2, 5, 23, 59, 59),
    datetime(2025, 2, 6),
]
PAYMENT_TABLES = {
    "batch_files": [
        (n, f"f{n}", received_at, "LF", True)
        for n, received_at in enumerate(RECEIVED_TIMESTAMPS, 1)
    ],
    "batch_lines": [
        *make_batch_with_header_and_trailer(
            1,
            make_detail_line("A", "20250130100000"),
            make_detail_line("C", "20250131100000", cents=500),
        ),
        *make_batch_with_header_and_trailer(
            2,
            make_detail_line("B", "20250130100200"),
            make_detail_line("R", "20250201090000", "DV", "A", -40),
        ),
        *make_batch_with_header_and_trailer(
            3,
            make_detail_line("C", "20250131100000", cents=500, response="05"),
            make_detail_line("S", "20250131120000", "DV", "C", -500),
            make_detail_line("A", "20250230100000"),
        ),
    ],
}
CARD = ("CARD-A", "M1", None)
EXPECTED_PAYMENT_RESULTS = {
    "batch_transaction_upsert": [
        ("A", 1, 2, datetime(2025, 1, 30, 10), "CP", None, 100, "COP", "00", *CARD, 1),
        (
            "B",
            2,
            2,
            datetime(2025, 1, 30, 10, 2),
            "CP",
            None,
            100,
            "COP",
            "00",
            *CARD,
            1,
        ),
        ("C", 3, 2, datetime(2025, 1, 31, 10), "CP", None, 500, "COP", "05", *CARD, 2),
        ("R", 2, 3, datetime(2025, 2, 1, 9), "DV", "A", -40, "COP", "00", *CARD, 1),
        ("S", 3, 3, datetime(2025, 1, 31, 12), "DV", "C", -500, "COP", "00", *CARD, 1),
    ],
    "batch_merchant_settlement": [
        ("M1", "COP", date(2025, 1, 30), 2, 0, 200, 0, 200, 200),
        ("M1", "COP", date(2025, 1, 31), 1, 1, 0, -500, -500, -300),
        ("M1", "COP", date(2025, 2, 1), 1, 0, 0, -40, -40, -340),
    ],
    "batch_refund_matching": [
        ("A", 1, 40, 100, "partial"),
        ("C", 1, 500, None, "no_purchase"),
    ],
    "batch_double_charges": [("B", "A", 120, "CARD-A", "M1", 100)],
    "batch_delivery_lag": [("2025-01", 4, 1, 6, 6), ("2025-02", 1, 4, 4, 4)],
    "batch_transaction_corrections": [("C", 3, 2, 1, "response", "00", "05")],
    "batch_month_close": [
        ("2025-01", "M1", "COP", "2025-01", "original", 3, 700),
        ("2025-02", "M1", "COP", "2025-01", "adjustment", 0, -1000),
        ("2025-02", "M1", "COP", "2025-02", "original", 1, -40),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    text_dir = write_tables(tmp_path_factory.mktemp("texts"), **TEXT_TABLES)
    payment_dir = write_tables(tmp_path_factory.mktemp("payments"), **PAYMENT_TABLES)
    return run_named_queries(
        spark, EXPECTED_TEXT_RESULTS, text_dir
    ) | run_named_queries(spark, EXPECTED_PAYMENT_RESULTS, payment_dir)


@pytest.mark.parametrize(
    "name, expected", (EXPECTED_TEXT_RESULTS | EXPECTED_PAYMENT_RESULTS).items()
)
def test_query_returns_expected_rows(results, name, expected):
    assert_same_rows(results[name].result(), expected)


def test_closed_month_is_immutable_and_interrupted_close_commits_nothing(
    spark, tmp_path
):
    def interrupt_commit(_):
        raise KeyboardInterrupt

    close_args = (
        *(make_table(spark, name, rows) for name, rows in PAYMENT_TABLES.items()),
        str(tmp_path),
    )
    january_ledger = close_months(*close_args, through=date(2025, 1, 1))
    assert_same_rows(january_ledger, EXPECTED_PAYMENT_RESULTS["batch_month_close"][:1])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "_commit", interrupt_commit)
        close_months(*close_args)
    for _ in range(2):
        ledger = close_months(*close_args)
        assert_same_rows(ledger, EXPECTED_PAYMENT_RESULTS["batch_month_close"])
        assert set(january_ledger.inputFiles()) < set(ledger.inputFiles())
    assert Snapshot(spark, str(tmp_path)).version == 2
    with pytest.raises(ValueError, match="close on day 6"):
        close_months(*close_args, closing_day=7)


def test_backdated_delivery_is_posted_to_next_open_month(spark, tmp_path):
    files, lines = (
        make_table(spark, name, rows) for name, rows in PAYMENT_TABLES.items()
    )
    close_months(
        files.where("file_id = 1"), lines, str(tmp_path), through=date(2025, 3, 1)
    )
    assert_same_rows(
        close_months(files.where("file_id <= 2"), lines, str(tmp_path)),
        [
            ("2025-01", "M1", "COP", "2025-01", "original", 2, 600),
            ("2025-04", "M1", "COP", "2025-01", "adjustment", 1, 100),
            ("2025-04", "M1", "COP", "2025-02", "adjustment", 1, -40),
        ],
    )
