"""Tests for streaming jobs with out-of-order batches and failures injected around commits."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from acopio.batch.layout import Field
from acopio.sales.loading import REJECTED_SALES
from acopio.sources.store import Snapshot, Transaction
from acopio.streaming import batch, catalog, sales
from acopio.streaming.feed import read_latin1_stream, read_table_stream
from tests.support import (
    LARGE_STORE_SETTINGS,
    NOON,
    make_search_response,
    make_detail_line,
    make_batch_with_header_and_trailer,
    make_search_page,
    collect_sorted_rows,
    search,
    make_table,
    make_track,
    write_rows,
)


class StreamingJobHarness:
    """Run a streaming job on a landing directory, restarting it for each new input file."""

    def __init__(self, spark, base_dir, source: str | None, start, *job_args):
        self.spark = spark
        self.source = source
        self.waves = 0
        self.inbox = base_dir / "inbox"
        self.store_dir = str(base_dir / "store")
        self.inbox.mkdir()
        self.start = lambda stream: start(stream, *job_args, self.store_dir)

    def land(self, rows, crash: str | None = None) -> Snapshot:
        """Write an input file, run the job and return a snapshot of the store.

        If ``crash`` is set, fail the job ``before`` or ``after`` its commit, then restart it.
        """
        self.waves += 1
        path = self.inbox / f"wave-{self.waves}"
        if self.source:
            write_rows(path, self.source, rows)
        else:
            path.write_bytes(rows)
        if crash:
            original_commit = Transaction._commit

            def inject_failure(store):
                if crash == "after":
                    original_commit(store)
                raise OSError("machine lost")

            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(Transaction, "_commit", inject_failure)
                self._run()
        self._run()
        return Snapshot(self.spark, self.store_dir)

    def _run(self) -> None:
        if self.source:
            stream = read_table_stream(self.spark, str(self.inbox), self.source)
        else:
            stream = read_latin1_stream(self.spark, str(self.inbox))
        self.start(stream).awaitTermination()


@pytest.fixture(params=[{}, LARGE_STORE_SETTINGS], ids=["small store", "large store"])
def either_grain(request, configure):
    configure(request.param)


@pytest.fixture
def dimensions(spark):
    customers = make_table(
        spark, "clientes", [(1, "Ana", 30, "Cali"), (2, None, 30, None)]
    )
    return customers, make_table(
        spark, "productos", [(n, "P", 0.1 * n) for n in range(1, 8)]
    )


def test_catalogs_are_published_when_complete_and_retracted_when_invalidated(
    spark, tmp_path
):
    def get_published_tracks(store):
        return collect_sorted_rows(
            store.read(catalog.PUBLISHED_CATALOGS).select("run_id", "track_name")
        )

    harness = StreamingJobHarness(
        spark, tmp_path, "search_pages", catalog.start_catalog_refresh
    )
    first_page, last_page = search([make_track("New")], run=2, attempt=2)
    assert get_published_tracks(harness.land([first_page])) == []
    assert get_published_tracks(
        harness.land([last_page, first_page], crash="before")
    ) == [(2, "New")]
    assert get_published_tracks(harness.land(search([make_track("Old")], run=1))) == [
        (2, "New")
    ]
    assert get_published_tracks(
        harness.land([make_search_response(make_search_page([]), run=2, attempt=1)])
    ) == [(1, "Old")]


def test_new_run_does_not_scan_older_pages_or_other_markets(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "search_pages", catalog.start_catalog_refresh
    )
    store = harness.land(
        search([make_track("Old")], run=1)
        + search([make_track("Far")], run=2, country="MX")
    )
    mx_catalog = store.read(catalog.PUBLISHED_CATALOGS, {"/market=MX"})
    # Corrupt these files so the job fails if it reads any of them.
    for file in store.read(catalog.SUCCESSES).inputFiles() + mx_catalog.inputFiles():
        Path(urlparse(file).path).write_bytes(b"spoilt")
    store = harness.land(search([make_track("New")], run=3))
    co_catalog = store.read(catalog.PUBLISHED_CATALOGS, {"/market=CO"})
    assert collect_sorted_rows(co_catalog.select("run_id", "track_name")) == [
        (3, "New")
    ]


def test_request_health_deduplicates_responses_across_restarts(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "search_pages", catalog.start_request_health
    )
    statuses = [429, 401, None, 500, 200]
    responses = [
        make_search_response(None, attempt=n, status=status)
        for n, status in enumerate(statuses, 1)
    ]
    harness.land(responses[:3], crash="after")
    store = harness.land(responses[1:], crash="before")
    assert collect_sorted_rows(store.read(catalog.REQUEST_HEALTH)) == [
        ("CO", NOON, 5, 1, 1, 1, 2, 4)
    ]


def test_each_file_is_ingested_exactly_once_even_with_duplicate_content(
    spark, tmp_path
):
    fields = [Field("word", 1, 5), Field("code", 6, 7)]
    harness = StreamingJobHarness(
        spark, tmp_path, None, batch.start_batch_ingest, fields
    )
    content = "HD\nseñal07\n \nNA\nTR\n".encode("latin-1")
    harness.land(content, crash="after")
    records = harness.land(content, crash="before").read(
        batch.landed_records_table(fields)
    )
    assert (
        collect_sorted_rows(records.drop("path"))
        == [(2, "señal", "07")] * 2 + [(4, None, None)] * 2
    )


@pytest.mark.usefixtures("either_grain")
def test_merchant_totals_apply_corrections_regardless_of_arrival_order(spark, tmp_path):
    def get_totals(store):
        return collect_sorted_rows(store.read(batch.MERCHANT_TOTALS).drop("currency"))

    original_hour = datetime(2025, 3, 9, 2)
    corrected_hour = datetime(2025, 4, 1, 5)
    harness = StreamingJobHarness(
        spark, tmp_path, "batch_lines", batch.start_merchant_totals
    )
    store = harness.land(
        make_batch_with_header_and_trailer(
            5,
            make_detail_line(1),
            make_detail_line(2, merchant=""),
            make_detail_line(3, merchant=""),
        )
    )
    assert get_totals(store) == [
        ("M1", original_hour, 1, 100),
        (None, original_hour, 2, 200),
    ]
    redated_line = make_detail_line(1, "20250401055959")
    declined_line = make_detail_line(2, response="05")
    corrections = [
        redated_line,
        declined_line,
        make_detail_line(3, merchant="", cents=7),
    ]
    expected = [("M1", corrected_hour, 1, 100), (None, original_hour, 1, 7)]
    assert (
        get_totals(
            harness.land(
                make_batch_with_header_and_trailer(9, *corrections), crash="after"
            )
        )
        == expected
    )
    assert (
        get_totals(
            harness.land(
                make_batch_with_header_and_trailer(
                    7, make_detail_line(1, cents=999), make_detail_line(2)
                )
            )
        )
        == expected
    )


def test_late_event_merges_two_sessions_into_one_burst(spark, tmp_path):
    def make_events(*seconds):
        return [
            make_detail_line(s, f"{NOON + timedelta(seconds=s):%Y%m%d%H%M%S}")
            for s in seconds
        ]

    harness = StreamingJobHarness(
        spark, tmp_path, "batch_lines", batch.start_card_bursts
    )
    assert (
        collect_sorted_rows(
            batch.read_card_bursts(
                harness.land(
                    make_batch_with_header_and_trailer(
                        1, *make_events(0, 600, 1800, 2400, 3001)
                    )
                )
            )
        )
        == []
    )
    burst = ("CARD-A", NOON, NOON + timedelta(seconds=2400))
    store = harness.land(
        make_batch_with_header_and_trailer(2, *make_events(1200, 600)), crash="before"
    )
    assert collect_sorted_rows(batch.read_card_bursts(store)) == [(*burst, 5)]
    assert collect_sorted_rows(
        batch.read_card_bursts(
            harness.land(
                make_batch_with_header_and_trailer(3, *make_events(0, 1200, 5))
            )
        )
    ) == [(*burst, 6)]


def test_burst_extends_across_partition_boundary(spark, configure, tmp_path):
    def make_events(*seconds):
        return [
            make_detail_line(10_000 + s, f"{midnight + timedelta(0, s):%Y%m%d%H%M%S}")
            for s in seconds
        ]

    configure({"spark.acopio.store.period": "day"})
    midnight = datetime(2025, 6, 1)
    harness = StreamingJobHarness(
        spark, tmp_path, "batch_lines", batch.start_card_bursts
    )
    harness.land(
        make_batch_with_header_and_trailer(1, *make_events(-1800, -1200, 600, 1200))
    )
    harness.land(make_batch_with_header_and_trailer(2, *make_events(-600)))
    burst = ("CARD-A", midnight - timedelta(0, 1800), midnight + timedelta(0, 1200), 6)
    assert collect_sorted_rows(
        batch.read_card_bursts(
            harness.land(make_batch_with_header_and_trailer(3, *make_events(0)))
        )
    ) == [burst]


def test_incoming_sales_are_aggregated_or_quarantined_exactly_once(
    spark, tmp_path, dimensions
):
    harness = StreamingJobHarness(
        spark, tmp_path, "ventas_carga", sales.start_daily_revenue, *dimensions
    )
    raw_sales = [
        (1, "2025-03-01", "1"),
        (1, "2025-03-02", "2"),
        (1, "ayer", "1"),
        (2, "", ""),
        (1, "2025-03-01", "4"),
    ]
    rows = [
        (1, n, NOON, customer, 1, day, units)
        for n, (customer, day, units) in enumerate(raw_sales)
    ]
    harness.land(rows[:4], crash="after")
    store = harness.land(rows)
    assert collect_sorted_rows(store.read(sales.DAILY_REVENUE)) == [
        ("Cali", date(2025, 3, 1), 2, Decimal("0.50"), 2),
        ("Cali", date(2025, 3, 2), 1, Decimal("0.20"), 0),
        (None, None, 1, None, 0),
    ]
    rejected_sales = store.read(REJECTED_SALES).select("raw_fecha", "status")
    assert collect_sorted_rows(rejected_sales) == [("ayer", "bad_date")]


@pytest.mark.usefixtures("either_grain")
def test_customer_spend_accumulates_exactly_across_batches(spark, tmp_path, dimensions):
    harness = StreamingJobHarness(
        spark, tmp_path, "ventas", sales.start_customer_spend, *dimensions
    )
    harness.land(
        [(1, 1, 1, None, 1), (2, 2, 1, None, None), (3, 404, 1, None, 1)],
        crash="before",
    )
    second_batch = [(4, 1, 2, None, 1), (5, 2, 1, None, None), (6, 1, 404, None, 1)]
    store = harness.land(second_batch, crash="after")
    assert collect_sorted_rows(store.read(sales.CUSTOMER_SPEND)) == [
        (1, "Ana", "Cali", 2, 2, Decimal("0.30")),
        (2, None, None, 2, None, None),
    ]


@pytest.mark.usefixtures("either_grain")
def test_sales_return_promotes_sixth_ranked_product_to_top_five(
    spark, tmp_path, dimensions
):
    def get_top_products(store):
        ranking = collect_sorted_rows(store.read(sales.TOP_PRODUCTS_BY_WINDOW))
        window_starts = {row[0] for row in ranking}
        return {
            (day - monday).days: [r[2] for r in ranking if r[0] == day]
            for day in window_starts
        }

    monday = date(2025, 3, 31)
    harness = StreamingJobHarness(
        spark, tmp_path, "ventas", sales.start_top_products, dimensions[1]
    )
    store = harness.land(
        [(n, 1, n, monday + timedelta(6), 10 * n) for n in range(1, 7)]
    )
    assert get_top_products(store) == dict.fromkeys([-21, -14, -7, 0], [6, 5, 4, 3, 2])
    store = harness.land([(7, 1, 6, monday + timedelta(7), -60)], crash="after")
    assert get_top_products(store) == {
        -21: [6, 5, 4, 3, 2],
        **dict.fromkeys([-14, -7, 0], [5, 4, 3, 2, 1]),
        7: [6],
    }
