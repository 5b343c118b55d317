"""Test the catalog queries on a small set of runs against hand-computed expected rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from acopio.catalog.drift import detect_schema_drift
from acopio.catalog.history import record_history, get_tracks_as_of
from acopio.catalog.runs import quarantine_responses
from acopio.plans.market_exports import export_markets, read_market_exports
from tests.support import (
    make_search_response,
    assert_same_rows,
    make_search_page,
    collect_sorted_rows,
    run_named_queries,
    search,
    make_table,
    make_track,
    write_rows,
    write_tables,
)

SUN, SHOUTED = "Sol", "SOL"
RUNS = [
    (1, datetime(2025, 1, 1), "CO", ["pop", "rock", "pop"]),
    (2, datetime(2025, 1, 8), "CO", ["pop", "rock", "jazz"]),
    (3, datetime(2025, 1, 9), "MX", ["pop", "folk"]),
]
RATE_LIMITED_RESPONSE = make_search_response(
    "slow down", run=2, genre="rock", status=429
)
TRUNCATED_RESPONSE = make_search_response('{"tracks"', run=2, genre="rock", attempt=2)
VALID_RESPONSES = [
    *search(
        [
            make_track(SUN, ["Ana"], "One", 10),
            make_track("Mar", ["Ana", "Beto"], "One", 50),
            make_track(SUN, ["Ana"], "Hits", 90),
        ]
    ),
    *search([make_track("Mar", ["Ana", "Beto"], "Live", 70)], genre="rock"),
    *search(
        [
            make_track(SUN, ["Ana"], "Two", 30),
            make_track("Río", ["Ana", "Ceci"], "", None),
        ],
        run=2,
    ),
    *search(
        [{"name": SHOUTED, "artists": [{"name": "Ana"}], "album": {}}],
        run=3,
        country="MX",
    ),
    make_search_response(make_search_page([]), run=3, country="MX", genre="folk"),
]
SEARCH_RESPONSES = [
    *VALID_RESPONSES,
    VALID_RESPONSES[0],
    RATE_LIMITED_RESPONSE,
    RATE_LIMITED_RESPONSE,
    TRUNCATED_RESPONSE,
]

EXPECTED = {
    "catalog_run_report": [
        (1, "pop", "CO", "ok", 3, 2),
        (1, "rock", "CO", "ok", 1, 1),
        (2, "pop", "CO", "ok", 2, 2),
        (2, "rock", "CO", "broken", 0, 0),
        (2, "jazz", "CO", "not_started", 0, 0),
        (3, "pop", "MX", "ok", 1, 1),
        (3, "folk", "MX", "empty", 0, 0),
    ],
    "catalog_staleness": [
        ("CO", "pop", 2, 2, 2, "ok", 2, 0),
        ("CO", "rock", 2, 1, 2, "broken", 1, 7),
        ("CO", "jazz", 1, 0, 2, "not_started", None, None),
        ("MX", "pop", 1, 1, 3, "ok", 3, 0),
        ("MX", "folk", 1, 0, 3, "empty", None, None),
    ],
    "catalog_response_quarantine": [
        (2, "CO", "rock", 0, 1, "rate_limited", 9),
        (2, "CO", "rock", 0, 2, "bad_json", 9),
    ],
    "catalog_refresh": [
        ("CO", "pop", 1, "pop", 2, SUN, "Ana", "Two", 30, 1000),
        ("CO", "pop", 2, "pop", 2, "Río", "Ana, Ceci", "", None, 1000),
        ("CO", "rock", 1, "rock", 1, "Mar", "Ana, Beto", "Live", 70, 1000),
        ("MX", "pop", 1, "pop", 3, SHOUTED, "Ana", "", 0, 0),
    ],
    "catalog_track_upsert": [
        ("CO", SUN, "Ana", "Two", 30, 1000, 30, 1, 2, 2),
        ("CO", "Mar", "Ana, Beto", "One", 50, 1000, 70, 1, 1, 1),
        ("CO", "Río", "Ana, Ceci", "", None, 1000, None, 2, 2, 1),
        ("MX", SHOUTED, "Ana", "", 0, 0, 0, 3, 3, 1),
    ],
    "catalog_listing_history": [
        ("CO", "pop", SUN, "Ana", 1, None, 2, 1),
        ("CO", "pop", "Mar", "Ana, Beto", 1, 2, 1, 1),
        ("CO", "pop", "Río", "Ana, Ceci", 2, None, 1, 2),
        ("CO", "rock", "Mar", "Ana, Beto", 1, None, 1, 1),
        ("MX", "pop", SHOUTED, "Ana", 3, None, 1, 1),
    ],
    "catalog_field_completeness": [
        *((1, key, 4, 0, 0, 0, False) for key in make_track()),
        *((2, key, 2, 0, int(key == "popularity"), 0, False) for key in make_track()),
        (3, "name", 1, 0, 0, 0, False),
        (3, "artists", 1, 0, 0, 0, False),
        (3, "album", 1, 0, 0, 1, True),
        (3, "popularity", 1, 1, 0, 0, True),
        (3, "duration_ms", 1, 1, 0, 0, True),
    ],
    "catalog_duplicate_audit": [(1, "CO", "pop", SUN, "Ana", 2, 2, 10, 90, 80)],
    "catalog_run_changes": [
        (2, "CO", "pop", SUN, "Ana", 1, 2, 1, "up"),
        (2, "CO", "pop", "Mar", "Ana, Beto", 1, 1, None, "left"),
        (2, "CO", "pop", "Río", "Ana, Ceci", 1, None, 2, "entered"),
    ],
    "catalog_artist_credits": [
        (SUN, "Ana", "Ana", 1, 2),
        (SHOUTED, "Ana", "Ana", 1, 1),
        ("Mar", "Ana, Beto", "Ana", 1, 2),
        ("Mar", "Ana, Beto", "Beto", 2, 2),
        ("Río", "Ana, Ceci", "Ana", 1, 1),
        ("Río", "Ana, Ceci", "Ceci", 2, 1),
    ],
    "catalog_top_artists": [
        ("CO", "pop", 1, "Ana", 4, 3, 30.0),
        ("CO", "pop", 2, "Beto", 1, 1, 50.0),
        ("CO", "pop", 3, "Ceci", 1, 1, None),
        ("CO", "rock", 1, "Ana", 1, 1, 70.0),
        ("CO", "rock", 2, "Beto", 1, 1, 70.0),
        ("MX", "pop", 1, "Ana", 1, 1, 0.0),
    ],
    "catalog_genre_overlap": [("CO", "pop", "rock", 3, 1, 1, 1 / 3)],
    "catalog_market_gaps": [(SHOUTED, "Ana", 1, 1, 0, 3)],
    "catalog_similar_tracks": [(SHOUTED, "Ana", SUN, "Ana", 1.0)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("runs"), search_runs=RUNS, search_pages=SEARCH_RESPONSES
    )
    return run_named_queries(spark, [*EXPECTED, "artist_influence"], data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_central_artist_has_highest_pagerank(results):
    # Expected ranks solve center = 0.05 + 0.85 * 2 * leaf and leaf = 0.05 + 0.85 * center / 2.
    center = pytest.approx(18 / 37, rel=0.01)
    leaf = pytest.approx(19 / 74, rel=0.01)
    expected = [("Ana", 2, center), ("Beto", 1, leaf), ("Ceci", 1, leaf)]
    assert results["artist_influence"].result() == expected


def test_each_distinct_response_is_accepted_or_quarantined(spark, tmp_path):
    quarantined_df = quarantine_responses(
        make_table(spark, "search_pages", SEARCH_RESPONSES), str(tmp_path)
    )
    assert_same_rows(
        quarantined_df,
        [(*RATE_LIMITED_RESPONSE, "rate_limited"), (*TRUNCATED_RESPONSE, "bad_json")],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sound_answers")).drop("reason"),
        VALID_RESPONSES,
    )


def test_late_arriving_run_splits_extends_and_closes_validity_intervals(
    spark, tmp_path
):
    def ingest_snapshots(**titles_by_run):
        rows = [
            row
            for run, titles in titles_by_run.items()
            for row in make_snapshot(int(run[3:]), titles)
        ]
        history_df = record_history(
            make_table(spark, "search_pages", rows), str(tmp_path)
        )
        return history_df, collect_sorted_rows(
            history_df.select("track_name", "from_run_id", "until_run_id", "editions")
        )

    def make_snapshot(run_id, titles):
        return search([make_track(title) for title in titles], run=run_id)

    assert ingest_snapshots(run1="ab", run3="ac")[1] == [
        ("a", 1, None, 2),
        ("b", 1, 3, 1),
        ("c", 3, None, 1),
    ]
    history_df, intervals = ingest_snapshots(run2="c", run4="a")
    assert intervals == [
        ("a", 1, 2, 1),
        ("a", 3, None, 2),
        ("b", 1, 2, 1),
        ("c", 2, 4, 2),
    ]
    assert collect_sorted_rows(
        get_tracks_as_of(history_df, 3).select("track_name")
    ) == [("a",), ("c",)]


def test_export_writes_only_changed_catalogs_and_handles_file_key_collisions(
    spark, tmp_path
):
    def run_export(dir_name, responses):
        write_rows(tmp_path / dir_name, "search_pages", responses)
        written_df = export_markets(
            spark, str(tmp_path / dir_name), str(tmp_path / "out"), genres=None
        )
        return collect_sorted_rows(written_df.select("country", "genre"))

    catalogs = [("CO", "r&b"), ("CO", "r/b"), ("NA", "r&b")]
    initial_responses = [
        row
        for c, g in catalogs
        for row in search([make_track("Old")], country=c, genre=g)
    ]
    assert run_export("first", initial_responses) == catalogs
    assert run_export(
        "second", initial_responses + search([make_track("New")], run=2, genre="r/b")
    ) == [("CO", "r/b")]
    exports_df = read_market_exports(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        exports_df.select("country", "genre", "file_key", "track_name", "request_no")
    ) == [
        ("CO", "r&b", "r_b", "Old", 1),
        ("CO", "r/b", "r_b", "New", 2),
        ("NA", "r&b", "r_b", "Old", 1),
    ]


def test_schema_drift_reports_added_and_removed_fields_between_months_with_responses(
    spark,
):
    bodies = [
        (1, '{"a/~": [1, 2.5, null], "b": true, "b": {}}'),
        (1, '{"\\u0062": {}}'),
        (2, '{"b": NaN}'),
        (2, '{"b": 1} trailing'),
        (3, '{"b": {"": "x"}}'),
        (5, "{}"),
    ]
    rows = [
        make_search_response(body, run=run_id, at=datetime(2025, month, 1))
        for run_id, (month, body) in enumerate(bodies)
    ]
    rows += [rows[0], make_search_response('{"c": 1}', status=500)]
    assert_same_rows(
        detect_schema_drift(make_table(spark, "search_pages", rows)),
        [
            ("2025-01", "/a~1~0", "array", 1, 1, "first"),
            ("2025-01", "/a~1~0/*", "number", 2, 1, "first"),
            ("2025-01", "/a~1~0/*", "null", 1, 1, "first"),
            ("2025-01", "/b", "object", 2, 2, "first"),
            ("2025-03", "/a~1~0", "array", 0, 0, "vanished"),
            ("2025-03", "/a~1~0/*", "number", 0, 0, "vanished"),
            ("2025-03", "/a~1~0/*", "null", 0, 0, "vanished"),
            ("2025-03", "/b", "object", 1, 1, "kept"),
            ("2025-03", "/b/", "string", 1, 1, "appeared"),
            ("2025-05", "/b", "object", 0, 0, "vanished"),
            ("2025-05", "/b/", "string", 0, 0, "vanished"),
        ],
    )
