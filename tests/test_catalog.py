"""Tests for the individual rules that transform raw search pages into catalogs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from acopio.catalog.pages import compute_page_cutoff
from acopio.catalog.runs import (
    compute_field_completeness,
    build_resume_requests,
    with_rejection_reason,
)
from acopio.catalog.tracks import (
    TRACK_COLUMNS,
    get_current_catalogs,
    extract_track_entries,
    extract_track_listings,
    with_popularity_rank,
)
from acopio.plans.catalog_export import export_catalogs, read_catalogs
from tests.support import (
    NOON,
    make_search_response,
    make_search_page,
    collect_sorted_rows,
    search,
    make_table,
    make_track,
    write_rows,
)

FULL_PAGE = make_search_page([make_track(f"T{n}") for n in range(10)])


def test_pagination_ends_at_first_stop_condition(spark):
    cases = {
        "empty page before a full one": (
            [FULL_PAGE, make_search_page([]), FULL_PAGE],
            "no_items",
            1,
        ),
        "items without a total": (
            [json.dumps({"tracks": {"items": [make_track()]}})],
            "past_total",
            0,
        ),
        "offset reaches the total": (
            [make_search_page([make_track()], 10)] * 3,
            "past_total",
            1,
        ),
        "short and null-only pages": (
            [make_search_page([make_track()]), make_search_page([None])]
            + [FULL_PAGE] * 4,
            "budget",
            5,
        ),
        "lost page": ([FULL_PAGE, FULL_PAGE], "broken", 2),
        "cut-off body": ([FULL_PAGE, FULL_PAGE[:-1], FULL_PAGE], "broken", 1),
        "text after the body": ([FULL_PAGE + " x"], "broken", 0),
    }
    responses = [
        make_search_response(body, 10 * n, genre=name)
        for name, (bodies, *_) in cases.items()
        for n, body in enumerate(bodies)
    ]
    cutoffs_df = compute_page_cutoff(make_table(spark, "search_pages", responses)).drop(
        "run_id", "country"
    )
    assert collect_sorted_rows(cutoffs_df) == sorted(
        (name, *expected) for name, (_, *expected) in cases.items()
    )


def test_track_limit_rounds_up_to_whole_pages(spark):
    responses_df = make_table(
        spark,
        "search_pages",
        [make_search_response(FULL_PAGE, offset) for offset in range(0, 70, 10)],
    )
    assert [
        extract_track_entries(responses_df, limit).count() for limit in (25, 50, 70)
    ] == [30, 50, 70]


def test_defaults_missing_keys_and_preserves_explicit_nulls(spark):
    items = [
        None,
        {},
        {"id": 1},
        {
            "name": None,
            "artists": None,
            "album": None,
            "popularity": None,
            "duration_ms": None,
        },
        make_track("é\n", ("A", None, "", "B"), None, 7, 8),
    ]
    entries_df = extract_track_entries(make_table(spark, "search_pages", search(items)))
    assert collect_sorted_rows(entries_df.select("item_pos", *TRACK_COLUMNS)) == [
        (2, "", "", "", 0, 0),
        (3, None, "", "", None, None),
        (4, "é\n", "A, B", None, 7, 8),
    ]


def test_deduplication_keeps_first_occurrence_regardless_of_popularity(spark):
    items = [
        make_track("Unknown", popularity=None),
        make_track("Twice", ("A", "B"), popularity=10),
        make_track("Tied", popularity=10),
        make_track("Twice", ("A", "B"), popularity=90),
        make_track("Twice", ("B", "A"), popularity=20),
    ]
    ranked_df = with_popularity_rank(
        extract_track_listings(make_table(spark, "search_pages", search(items)))
    )
    assert collect_sorted_rows(
        ranked_df.select("place", "track_name", "popularity")
    ) == [
        (1, "Twice", 20),
        (2, "Twice", 10),
        (3, "Tied", 10),
        (4, "Unknown", None),
    ]


def test_catalog_falls_back_to_latest_run_with_tracks(spark):
    responses = search([make_track("Oldest")], run=1) + search(
        [make_track("Old")], run=2
    )
    responses += [
        make_search_response(make_search_page([]) if run_id % 2 else None, run=run_id)
        for run_id in range(3, 12)
    ]
    responses += [
        row
        for n in range(1, 12)
        for row in search([make_track(f"{n}")], run=n, genre="g")
    ]
    catalogs_df = get_current_catalogs(make_table(spark, "search_pages", responses))
    assert collect_sorted_rows(catalogs_df.select("genre", "track_name")) == [
        ("g", "11"),
        ("pop", "Old"),
    ]


def test_type_mismatches_do_not_fail_job_or_search(spark):
    bodies = [
        '{"tracks": 5}',
        '{"tracks": {"total": "many", "items": {}}}',
        '{"tracks": {"total": 1e999, "items": [3, "x", []]}}',
        '{"tracks": {"total": 9, "items": [{"name": {"a": 1, "a": 2}}]}}',
        make_search_page(
            [
                {"name": [1], "artists": "Ana", "album": 3, "popularity": "high"},
                make_track("Sound"),
            ]
        ),
        make_search_page([{"name": 7, "popularity": 10**30, "duration_ms": True}]),
    ]
    rows = [make_search_response(body, genre=str(n)) for n, body in enumerate(bodies)]
    rows += [
        make_search_response(make_search_page([]), 10, genre=str(n))
        for n in range(len(bodies))
    ]
    responses_df = make_table(spark, "search_pages", rows)
    assert collect_sorted_rows(compute_page_cutoff(responses_df).select("outcome")) == [
        ("no_items",)
    ] * len(bodies)
    assert "bad_json" not in {
        row.reason for row in with_rejection_reason(responses_df).collect()
    }
    entries = collect_sorted_rows(
        extract_track_entries(responses_df).select("track_name", "popularity")
    )
    assert {("7", None), ("Sound", 50)} <= set(entries)


def test_body_is_valid_iff_python_parses_it_as_one_json_object(spark):
    def is_json_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    # The malformed bodies are synthetic.
    suffixes = [
        "",
        " \n",
        ',"x":1',
        ',"closed":true} junk',
        ",{}",
        "]",
        "]}",
        '],"x":[{}',
        ",[1",
        "}",
    ]
    mistyped_body = make_search_page([{"name": "T", "artists": 5}], total=1)
    bodies = [
        valid_body + suffix
        for valid_body in (make_search_page([make_track()], 1), mistyped_body, "{}")
        for suffix in suffixes
    ]
    bodies += [
        "",
        "null",
        "[]",
        "[{}]",
        '""',
        "5",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a" 1}',
        '{"a": 01}',
    ]
    bodies += [mistyped_body[:pos] for pos in range(len(mistyped_body))]
    bodies += [
        mistyped_body[:pos] + mistyped_body[pos + 1 :]
        for pos in range(len(mistyped_body))
    ]
    rows = [make_search_response(body, run=n) for n, body in enumerate(bodies)]
    responses_df = make_table(
        spark,
        "search_pages",
        rows + [make_search_response("{}", 10, run=row[0]) for row in rows],
    )
    runs_df = make_table(
        spark, "search_runs", [(n, NOON, "CO", ["pop"]) for n in range(len(bodies))]
    )
    invalid_bodies = [body for body in bodies if not is_json_object(body)]
    for flagged_df in (
        compute_page_cutoff(responses_df).where("outcome = 'broken'"),
        with_rejection_reason(responses_df).where("reason = 'bad_json'"),
        build_resume_requests(runs_df, responses_df),
    ):
        assert [
            bodies[run_id]
            for (run_id,) in collect_sorted_rows(flagged_df.select("run_id"))
        ] == invalid_bodies
    assert not {
        bodies[row.run_id] for row in extract_track_entries(responses_df).collect()
    } & set(invalid_bodies)


def test_nested_duplicate_keys_do_not_drop_entries(spark):
    items = [{"name": "0", "x": "X"}, {"name": "", "album": "X"}, {"other": "X"}]
    body = make_search_page(items, total=3).replace('"X"', '{"a": 1, "a": 2}')
    responses_df = make_table(
        spark,
        "search_pages",
        [make_search_response(body), make_search_response(make_search_page([]), 10)],
    )
    assert extract_track_entries(responses_df).count() == 3
    counts = {
        row.field_name: row[2:6]
        for row in compute_field_completeness(responses_df).collect()
    }
    assert (counts["name"], counts["album"]) == ((3, 1, 0, 1), (3, 2, 0, 0))


def test_resume_requests_only_pages_before_end_of_search(spark):
    responses = [
        make_search_response(FULL_PAGE),
        make_search_response("{}", 10, status=429),
        make_search_response("{}", 10, status=429),
        make_search_response(None, 10, attempt=2),
        make_search_response(make_search_page([]), 30),
    ]
    runs_df = make_table(spark, "search_runs", [(1, NOON, "CO", ["pop"])])
    requests_df = build_resume_requests(
        runs_df, make_table(spark, "search_pages", responses)
    )
    assert collect_sorted_rows(requests_df) == [
        (1, "pop", 10, "CO", 2),
        (1, "pop", 20, "CO", 0),
    ]


def read_csv_text(output) -> str:
    (part_file,) = Path(output.path).glob("*.csv")
    return part_file.read_bytes().decode()


def test_export_overwrites_genre_only_when_it_has_tracks(spark, tmp_path, caplog):
    def run_export(name, responses):
        write_rows(tmp_path / name, "search_pages", responses)
        return export_catalogs(
            spark, str(tmp_path / name), str(tmp_path / "out"), "MX", genres
        )

    genres = ["música/r&b", "rock"]
    tracks = [
        make_track('Say "hi", ok', ("A", "B"), None, 1),
        make_track(" Top ", popularity=99),
    ]
    rnb_output, rock_output = run_export(
        "first",
        search(tracks, country="MX", genre=genres[0])
        + search([make_track("Old")], country="MX", genre="rock")
        + search([make_track("Elsewhere")], genre="rock", run=2),
    )
    expected = (
        "track_name,artist,album,popularity,duration_ms,genre,country\n"
        " Top ,Ana,Album,99,1000,música/r&b,MX\n"
        '"Say ""hi"", ok","A, B",,1,1000,música/r&b,MX\n'
    )
    assert (rnb_output.name, rnb_output.row_count, read_csv_text(rnb_output)) == (
        "música_r_b",
        2,
        expected,
    )
    assert collect_sorted_rows(
        read_catalogs(spark, [rnb_output]).select("file_key", "place", "popularity")
    ) == [
        ("música_r_b", 1, 99),
        ("música_r_b", 2, 1),
    ]

    assert run_export(
        "second", search([make_track("New")], country="MX", genre="rock")
    ) == [rock_output]
    assert "New" in read_csv_text(rock_output) and "Old" not in read_csv_text(
        rock_output
    )
    assert read_csv_text(rnb_output) == expected
    assert "no tracks for genre 'música/r&b'" in caplog.text


def test_export_reads_json_lines_and_uses_default_genres(spark, tmp_path):
    responses = search([make_track()], genre="salsa") + search(
        [make_track()], genre="polka"
    )
    make_table(spark, "search_pages", responses).write.json(str(tmp_path / "landed"))
    outputs = export_catalogs(
        spark,
        str(tmp_path / "landed"),
        str(tmp_path / "out"),
        genres=[],
        answers_format="json",
    )
    assert [output.name for output in outputs] == ["salsa"]
    with pytest.raises(ValueError, match="needs a name"):
        export_catalogs(
            spark, str(tmp_path / "landed"), str(tmp_path / "out"), genres=[""]
        )
