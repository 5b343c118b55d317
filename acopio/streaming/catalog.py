"""Streaming jobs that update catalogs and request health metrics from search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acopio.catalog.pages import (
    RESPONSE_KEY,
    CATALOG_KEY,
    SEARCH_KEY,
    filter_usable_responses,
)
from acopio.catalog.stores import LISTING_SCHEMA
from acopio.catalog.tracks import (
    get_current_catalogs,
    get_latest_listings,
    of_latest_run,
)
from acopio.functions.calendar import hour_start
from acopio.operators.joins import lookup_join
from acopio.session import run_in_parallel
from acopio.sources.scratch import materialize_with_metrics
from acopio.sources.store import (
    StoredTable,
    Transaction,
    text_partition_expr,
    period_partition_expr,
    make_sum_combiner,
)
from acopio.streaming.feed import write_stream_to_store, deduplicate_with_state

_ANSWER_KEY = (
    "run_id bigint, country string, genre string, page_offset int, attempt int"
)

SUCCESSES = StoredTable(
    "successes", f"{_ANSWER_KEY}, http_status int, body string", ordered_by="run_id"
)
PUBLISHED_CATALOGS = StoredTable(
    "catalogs",
    f"country string, genre string, place int, run_id bigint, {LISTING_SCHEMA}",
    {"market": text_partition_expr("country")},
)
SEEN_ANSWERS = StoredTable("seen_answers", _ANSWER_KEY, ordered_by="run_id")
REQUEST_HEALTH = StoredTable(
    "request_health",
    "country string, hour_start timestamp_ntz, answers bigint, succeeded bigint, "
    "rate_limited bigint, unauthorized bigint, failed bigint, retries bigint",
    {"period": period_partition_expr("hour_start")},
    combine=make_sum_combiner("country", "hour_start"),
)


def start_catalog_refresh(
    answers: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the latest complete, non-empty search per market and genre to ``PUBLISHED_CATALOGS``.

    Each micro-batch re-evaluates the affected searches from all their pages so far and rewrites
    only their market partitions. Pages of older runs are retained as a fallback. They are read only
    in the rare case that a late response with a lower attempt invalidates a published search.
    """

    def process_batch(store: Transaction, batch_df: DataFrame) -> None:
        batch_df, stored = store.near(SUCCESSES, batch_df.select(*SUCCESSES.columns))
        (affected_searches, partitions), _ = run_in_parallel(
            store.spark,
            lambda: store.locate(
                PUBLISHED_CATALOGS, batch_df.select(*SEARCH_KEY).distinct()
            ),
            lambda: store.append(SUCCESSES, batch_df),
        )
        pages = lookup_join(
            stored, affected_searches, SEARCH_KEY, "left_semi"
        ).unionByName(batch_df)

        def refresh_catalogs(published: DataFrame) -> DataFrame:
            unaffected = published.join(affected_searches, SEARCH_KEY, "left_anti")
            latest = of_latest_run(unaffected.unionByName(get_latest_listings(pages)))
            return _with_rebuilt_catalogs(store, published, latest)

        store.rewrite(PUBLISHED_CATALOGS, refresh_catalogs, partitions)

    return write_stream_to_store(
        filter_usable_responses(answers), store_dir, process_batch, interval
    )


def _with_rebuilt_catalogs(
    store: Transaction, published: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return ``latest``, rebuilding from history any catalog whose published run is now invalid."""
    runs = published.where("place = 1").selectExpr(
        *CATALOG_KEY, "run_id AS published_run"
    )
    is_invalid = F.expr(
        "published_run IS NOT NULL AND (run_id IS NULL OR run_id < published_run)"
    )
    flagged, metrics = materialize_with_metrics(
        latest.join(runs, CATALOG_KEY, "full").withColumn("lost", is_invalid),
        lost=F.count_if("lost"),
    )
    valid_catalogs = flagged.where("NOT lost").select(*latest.columns)
    if not metrics["lost"]:
        return valid_catalogs
    invalid_keys = flagged.where("lost").select(*CATALOG_KEY).distinct()
    history = lookup_join(store.read(SUCCESSES), invalid_keys, CATALOG_KEY, "left_semi")
    return valid_catalogs.unionByName(get_current_catalogs(history))


def start_request_health(
    answers: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count deduplicated responses by outcome per market and hour into ``REQUEST_HEALTH``."""

    def process_batch(store: Transaction, batch_df: DataFrame) -> None:
        hourly_counts = (
            deduplicate_with_state(store, SEEN_ANSWERS, batch_df)
            .groupBy("country", hour_start("fetched_at").alias("hour_start"))
            .agg(
                F.count("*").alias("answers"),
                F.expr("count_if(http_status = 200) AS succeeded"),
                F.expr("count_if(http_status = 429) AS rate_limited"),
                F.expr("count_if(http_status = 401) AS unauthorized"),
                F.expr("count(*) - count_if(http_status IN (200, 429, 401)) AS failed"),
                F.expr("count_if(attempt > 1) AS retries"),
            )
        )
        store.append(REQUEST_HEALTH, hourly_counts)

    projected_df = answers.select(*RESPONSE_KEY, "fetched_at", "http_status")
    return write_stream_to_store(projected_df, store_dir, process_batch, interval)
