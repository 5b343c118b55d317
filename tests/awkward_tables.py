"""Hand-written edge-case tables. All names, cards and malformed strings are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

from tests.support import (
    NOON,
    make_search_response,
    make_batch_lines,
    make_detail_line,
    make_batch_with_header_and_trailer,
    layout,
    make_search_page,
    search,
    make_track,
)

BIG_ID = 2**62 + 1
SPECIAL_CHARS_TEXT = ' a,"b"\\ \r\n#c\r😀 '


def build_edge_case_tables() -> dict[str, list[tuple]]:
    return {**_build_sales_tables(), **_build_batch_tables(), **_build_search_tables()}


def _build_sales_tables() -> dict[str, list[tuple]]:
    customers = [
        (1, "Mostrador", None, "Pasto"),
        (2, "Ana Peña", 30, "Cali"),
        (3, "Ana Peña", 30, "Cali"),
        (4, " ANA  PEN\u0303A ", 30, "calí"),
        (5, "Ana Pela", 30, "Cali"),
        (6, "Ana Pelas", 30, "Cali"),
        (7, "Ana Peal", 31, "Cali"),
        (8, None, 119, None),
        (9, "", 120, ""),
        (10, SPECIAL_CHARS_TEXT, -1, "Tunja"),
        (11, "\\N", 0, "Neiva"),
        (12, "Nunca", 45, "Leticia"),
        (13, "", 120, ""),
        (BIG_ID, "Grande", 9, "Mitú"),
    ]
    products = [
        (1, "Pan", 1000.0),
        (2, "Pan", 1000.0),
        (3, None, 0.005),
        (4, "Sin precio", None),
        (5, "Roto", float("nan")),
        (6, "Infinito", float("inf")),
        (7, SPECIAL_CHARS_TEXT, 1.005),
        (8, "", 0.0),
        (9, "Nunca", 3333.333333333333),
        (10, "Descuento", -2.675),
        (BIG_ID, "Caro", 1e12),
    ]
    base_date = date(2024, 1, 31)
    later_date = date(2025, 10, 1)
    sales = [
        *[(1, product, base_date, 2) for product in (1, 1, 2, 3, 4, 5, 6, 7)],
        *[(2, product, base_date, 2) for product in (1, 2, 3)],
        (2, 2, later_date, 2),
        (3, 1, date(2025, 9, 30), -7),
        (3, 2, date(2025, 9, 30), 0),
        (4, 8, date(2025, 2, 28), None),
        (5, 404, base_date, 1),
        (404, 1, base_date, 1),
        (6, 4, None, 3),
        (8, 3, None, -1),
        (8, 4, date(2024, 12, 30), 1),
        (9, 5, base_date, None),
        (10, 1, date(2025, 1, 5), 5),
        (11, 2, date(2025, 12, 10), 5),
        (7, 10, base_date, 1),
        (None, None, None, None),
        (None, None, None, None),
        (BIG_ID, BIG_ID, base_date, 10**12),
    ]
    raw_dates_and_quantities = [
        ("2026-01-05", "3"),
        (" 2024-01-31 ", " +4 "),
        ("", ""),
        (None, None),
        ("2026-02-30", "1"),
        ("2026-1-5", "x"),
        ("0000-01-01", "1"),
        ("2026-01-05\n", "1"),
        ("2025-03-01", "-0009"),
        ("2025-03-02", "1"),
        ("1500-01-01", "1"),
        ("2026-01-05", "9223372036854775808"),
        ("2026-01-05", "1.0"),
        ("2026-01-05", "\t1"),
        ("2026-01-05", "١"),
        ("2023-07-07", "9223372036854775807"),
    ]
    loads = [(BIG_ID, 8, 7), (7, 2, 1), (9, None, 404), (BIG_ID + 1, 9, 5)]
    staged_sales = [
        (load_id, row_no * 3, NOON, customer, product, *raw_values)
        for load_id, customer, product in loads
        for row_no, raw_values in enumerate(raw_dates_and_quantities)
    ]
    return {
        "clientes": customers,
        "productos": products,
        "ventas": [(n * 5 + 2**40, *sale) for n, sale in enumerate(sales)],
        "ventas_carga": staged_sales + staged_sales[::3],
    }


def _build_batch_tables() -> dict[str, list[tuple]]:
    first_sale = 2**40
    payments = [
        make_detail_line(1, cents=200000, sale=first_sale, note='a,"b"'),
        make_detail_line(
            2, "20250309023200", cents=200000, sale=first_sale + 5, seq=2, note="N/A"
        ),
        make_detail_line(
            3, "20250309023401", cents=200000, sale=first_sale + 5, seq=2, note="\tNA\t"
        ),
        make_detail_line(
            4,
            "20250309023401",
            cents=200000,
            sale=first_sale + 20,
            seq=3,
            note="\xa0NA",
        ),
        make_detail_line(
            5, "20250309024401", cents=1, sale=first_sale + 10, seq=3, note="\x85\x1c"
        ),
        make_detail_line(
            6, "20250309025402", sale=1, seq=3, merchant="", note="ñ€😀\n#"
        ),
        make_detail_line(7, kind="DV", parent=1, cents=-200000, seq=7, card=""),
        make_detail_line(8, kind="DV", parent=2, cents=-1, seq=0, currency=""),
        make_detail_line(9, kind="DV", parent=5, cents=-2, seq=9, card="CARD-B"),
        make_detail_line(10, kind="DV", cents=-3, seq=10, card="CARD-B"),
        make_detail_line(11, kind="CC", parent=7, response="NA", seq=11, card="CARD-B"),
        make_detail_line(12, kind="RP", parent=11, response="", seq=12, card="CARD-C"),
    ]
    cycles_and_orphans = [
        make_detail_line(ref, "15000101000000", "CC", parent, card="", seq=ref - 17)
        for ref, parent in ((20, 20), (21, 22), (22, 21), (23, 21), (24, 404), (25, 24))
    ]
    malformed_lines = [
        make_detail_line(""),
        make_detail_line(1, "20250230120000"),
        make_detail_line(1, "20250101235960"),
        make_detail_line(1, "20250101240000"),
        make_detail_line(1, "00000101000000"),
        make_detail_line(1, cents="00000000000100"),
        make_detail_line(30, sale="12")[:140],
        make_detail_line(31)[:60],
        make_detail_line(32, card="CARD-D") + "EXTRA",
        "DT",
        "",
        " \t\xa0 ",
        " " * 300 + "only where no field reads",
        "#D",
    ]
    balanced = ["HD", make_detail_line(40, cents=-5, card=""), f"TR{1:09d}{-5:+018d}"]
    lines = [
        *make_batch_with_header_and_trailer(1, *payments),
        *make_batch_with_header_and_trailer(2, *cycles_and_orphans, *malformed_lines),
        *make_batch_with_header_and_trailer(
            3, *payments[1:5], payments[1], make_detail_line(6, response="05", card="")
        ),
        *make_batch_lines(4, *balanced),
        *make_batch_lines(5, *balanced, step=70_000),
        *make_batch_lines(6, *balanced, "  "),
        *make_batch_lines(7, *reversed(balanced)),
        *make_batch_lines(8, "HD", f"TR{1:09d}{0:+018d}"),
        *make_batch_lines(9, "HD", balanced[1], f"TR{1:09d}{5:+018d}"),
        *make_batch_lines(10, make_detail_line(50)),
        *make_batch_lines(BIG_ID, *balanced),
        *make_batch_lines(404, *balanced),
    ]
    file_names = {
        1: "a",
        2: "b",
        3: "a",
        4: "c",
        5: "d",
        6: "c",
        7: "C",
        8: "e",
        9: "f",
        10: "g",
    }
    file_names |= {11: "f", BIG_ID: "c"}
    line_endings = [
        ("LF", True),
        ("CRLF", False),
        (None, None),
        ("CRLF", True),
        ("LF", False),
    ]
    detail_layout = layout(
        ("1", 1, 680, "Grupo"),
        ("2", 1, 2),
        ("3", 3, 53, None),
        ("4.a b", 54, 67, "grupo"),
        ("5", 71, 72),
        ("6", 99, 128),
        ("7", 170, 209),
        ("8`", 101, 103),
        ("9", 676, 682),
        ("2", 5, 6),
        (None, 1, 2),
        ("10", None, 2),
    )
    extract_layout = layout(
        ("1", 0, 1),
        ("1", 71, 72),
        ("2", 9, 8),
        ("3", 170, 175),
        ("4", 900, 999),
        sheet="Extract",
    )
    header_trailer_layout = layout(("1", 1, 2), ("2", 3, 10), sheet="Header") + layout(
        ("1", 3, 29), sheet="Tail"
    )
    return {
        "layout_rows": detail_layout + extract_layout + header_trailer_layout,
        "batch_lines": lines,
        "batch_files": [
            (
                file_id,
                name,
                datetime(2025, 1 + n % 2, 1),
                *line_endings[n % len(line_endings)],
            )
            for n, (file_id, name) in enumerate(file_names.items())
        ],
    }


def _build_search_tables() -> dict[str, list[tuple]]:
    items = [
        make_track("Uno", ("Ana", None, "", "Beto, y Cía"), popularity=10),
        None,
        {},
        {"id": 1},
        {"artists": None},
        make_track("Uno", ("Ana", "Beto", "y Cía"), "Other", 90),
        make_track(None, (), None, None, None),
        make_track(None, (), "Later", 5),
        {
            "name": "0",
            "artists": [None, {}, {"name": "Ana"}, {"name": "Ana"}],
            "album": {},
        },
        {"name": "", "album": None, "popularity": 0, "artists": [{"name": "Zoe"}]},
        make_track(SPECIAL_CHARS_TEXT, ("Zoe", "Íñigo", "😀"), "\\N", 10),
        make_track("#uno", ("\uffee", "Solo"), popularity=10),
    ]
    full_page = make_search_page([make_track(f"T{n}", popularity=n) for n in range(10)])
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        full_page[:-1],
        full_page + "}",
        full_page + full_page,
        "{'a': 1}",
    ]
    last_page_bodies = [
        "{}",
        ' { "tracks" : null } ',
        '{"tracks": {"total": 5}}',
        make_search_page(None),
        json.dumps({"tracks": {"items": [make_track()]}}),
        make_search_page([make_track()], None),
        make_search_page([make_track()], 10),
    ]
    responses = [
        *search(items),
        *search(items[::-1], run=2),
        *search([], run=3),
        *search([None, {}], run=4),
        make_search_response(full_page, run=5),
        make_search_response(make_search_page([]), 30, run=5),
        *search(items[:6], run=2, genre="música/r&b"),
        *search(items[4:], run=1, genre="música r.b"),
        *search(items[8:], run=1, genre=""),
        *search([make_track("Lejos"), items[0]], run=BIG_ID, country="NA"),
        *[
            make_search_response(full_page, offset, run=2, genre="rock")
            for offset in (0, 5, 10, 20, 30, 40, 50)
        ],
        make_search_response(
            None, genre="jazz", status=None, at=datetime(2025, 3, 9, 2, 30)
        ),
        make_search_response("{}", genre="jazz", attempt=2, status=429),
        make_search_response("{}", genre="jazz", attempt=3, status=401),
        make_search_response(full_page, genre="jazz", attempt=4, status=500),
        make_search_response(
            make_search_page([make_track("First")], 5), genre="jazz", attempt=5
        ),
        make_search_response(full_page, genre="jazz", attempt=6),
        make_search_response(
            make_search_page([make_track("Past")], 5), 10, genre="jazz"
        ),
        make_search_response(full_page, 50, genre="soul"),
    ]
    for i, body in enumerate(invalid_bodies + last_page_bodies):
        search_key = {"run": 6, "genre": f"g{i}"}
        responses += [
            make_search_response(full_page, **search_key),
            make_search_response(body, 10, **search_key),
            make_search_response(full_page, 20, **search_key),
        ]
        responses.append(make_search_response(full_page, 10, attempt=2, **search_key))
    genres_by_run = {
        1: None,
        2: ["pop", "pop", None, "música/r&b", "Pop"],
        3: [],
        4: ["pop"],
        5: ["pop"],
        6: [f"g{i}" for i in range(20)],
        7: [None],
    }
    return {
        "search_pages": responses + responses[::4],
        "search_runs": [
            (run, NOON, "CO", genres) for run, genres in genres_by_run.items()
        ],
    }
