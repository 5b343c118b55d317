"""Streaming jobs that incrementally update records, merchant totals and card bursts.

The jobs that take ``lines`` require all lines of a batch file to arrive in the same micro-batch,
since the complete file is needed to identify its first and last lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acopio.batch.layout import Field
from acopio.batch.records import parse_fields, filter_file_records, build_wide_schema
from acopio.batch.transactions import (
    IS_APPROVED,
    TRANSACTIONS,
    get_current_transactions,
    latest_versions,
    get_valid_details,
)
from acopio.functions.calendar import epoch_seconds, hour_start
from acopio.session import run_in_parallel
from acopio.sources.latin1 import number_lines
from acopio.sources.store import (
    Snapshot,
    StoredTable,
    Transaction,
    period_partition_expr,
    make_sum_combiner,
)
from acopio.streaming.feed import write_stream_to_store

BURST_GAP_SECONDS = 600
MIN_BURST_EVENTS = 3


def _aggregate_merchant_totals(rows: DataFrame) -> DataFrame:
    """Sum totals by merchant, currency and hour, dropping rows zeroed out by corrections."""
    totals = make_sum_combiner("merchant", "currency", "hour_start")(rows)
    return totals.where("approved != 0 OR net_cents != 0")


SETTLED_VERSIONS = StoredTable(
    "transactions",
    "txn_ref string, file_id bigint, line_no bigint, txn_time timestamp_ntz, cents bigint, "
    "currency string, response string, merchant string, versions bigint",
    TRANSACTIONS.folders,
    combine=latest_versions,
    ordered_by="txn_ref",
)
MERCHANT_TOTALS = StoredTable(
    "merchant_totals",
    "merchant string, currency string, hour_start timestamp_ntz, approved bigint, net_cents bigint",
    {"period": period_partition_expr("hour_start")},
    combine=_aggregate_merchant_totals,
)
CARD_EVENTS = StoredTable(
    "card_events",
    "card string, txn_ref string, txn_time timestamp_ntz",
    {"period": period_partition_expr("txn_time")},
)
# Sessions are partitioned by period. The few that an event from another period could extend go in
# the "borders" partition, so a micro-batch only reads that partition and its own events' periods.
_SESSION_START_PERIOD = period_partition_expr(
    f"first_time - INTERVAL {BURST_GAP_SECONDS} SECONDS"
)
_SESSION_END_PERIOD = period_partition_expr(
    f"last_time + INTERVAL {BURST_GAP_SECONDS} SECONDS"
)
CARD_SESSIONS = StoredTable(
    "card_sessions",
    "card string, first_time timestamp_ntz, last_time timestamp_ntz, events bigint",
    {
        "period": f"IF({_SESSION_START_PERIOD} = {_SESSION_END_PERIOD}, string({_SESSION_END_PERIOD}), 'borders')"
    },
)


def landed_records_table(fields: Sequence[Field]) -> StoredTable:
    """Define the wide records table: source path, line number and one string column per field."""
    return StoredTable(
        "records", build_wide_schema("path string, line_no bigint", fields)
    )


def start_batch_ingest(
    text: DataFrame,
    fields: Sequence[Field],
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the records of each file from ``read_latin1_stream`` to the wide table.

    Start the stream within ``deterministic_splits`` to best distribute large files across tasks.
    """

    def append_records(store: Transaction, batch_df: DataFrame) -> None:
        records = filter_file_records(number_lines(batch_df), fields).drop("line_count")
        store.append(landed_records_table(fields), parse_fields(records, fields))

    return write_stream_to_store(text, store_dir, append_records, interval)


def start_merchant_totals(
    lines: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain approved transaction totals by merchant, currency and hour in ``MERCHANT_TOTALS``.

    The current version of every transaction is also stored. When a newer version arrives, the old
    contribution is subtracted and the new one added, so no hour needs to be recomputed.
    """
    value_columns = ["txn_time", "cents", "currency", "response", "merchant"]

    def compute_deltas(versions: DataFrame, sign: int) -> DataFrame:
        return versions.where(IS_APPROVED).select(
            "merchant",
            "currency",
            hour_start("txn_time").alias("hour_start"),
            F.lit(sign).alias("approved"),
            (F.col("cents") * sign).alias("net_cents"),
        )

    def update_totals(store: Transaction, batch_df: DataFrame) -> None:
        incoming, stored = store.near(
            SETTLED_VERSIONS, get_current_transactions(batch_df, *value_columns)
        )
        previous = stored.join(incoming, "txn_ref", "left_semi")
        latest = latest_versions(previous.unionByName(incoming))
        deltas = _aggregate_merchant_totals(
            compute_deltas(latest, 1).unionByName(compute_deltas(previous, -1))
        )
        run_in_parallel(
            store.spark,
            lambda: store.append(MERCHANT_TOTALS, deltas),
            lambda: store.append(SETTLED_VERSIONS, incoming),
        )

    return write_stream_to_store(lines, store_dir, update_totals, interval)


def start_card_bursts(
    lines: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain per-card sessions of events at most ten minutes apart; see ``read_card_bursts``.

    Sessions below the burst threshold are also stored, since a late event may extend or merge them.
    Events are deduplicated against those already stored, so redelivery is idempotent.
    """

    def update_sessions(store: Transaction, batch_df: DataFrame) -> None:
        events = (
            get_valid_details(batch_df).select(*CARD_EVENTS.columns).dropna().distinct()
        )
        events, partitions = store.locate(CARD_EVENTS, events)
        new_events = events.join(
            store.read(CARD_EVENTS, partitions), events.columns, "left_anti"
        )

        def merge_new_events(stored_sessions: DataFrame) -> DataFrame:
            return _merge_sessions(
                stored_sessions.unionByName(_aggregate_time_slots(new_events))
            )

        run_in_parallel(
            store.spark,
            lambda: store.rewrite(
                CARD_SESSIONS, merge_new_events, partitions | {"/period=borders"}
            ),
            lambda: store.append(CARD_EVENTS, new_events),
        )

    return write_stream_to_store(lines, store_dir, update_sessions, interval)


def read_card_bursts(store: Snapshot) -> DataFrame:
    """Return the stored card sessions with at least three events."""
    return store.read(CARD_SESSIONS).where(F.col("events") >= MIN_BURST_EVENTS)


def _aggregate_time_slots(events: DataFrame) -> DataFrame:
    """Pre-aggregate each card's events into ten-minute slots.

    Events in a slot always share a session, so even a hot card yields at most 144 rows per day.
    """
    slot = F.floor(epoch_seconds(F.col("txn_time")) / BURST_GAP_SECONDS)
    return (
        events.groupBy("card", slot.alias("slot"))
        .agg(
            F.min("txn_time").alias("first_time"),
            F.max("txn_time").alias("last_time"),
            F.count("*").alias("events"),
        )
        .drop("slot")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each card's sessions that overlap or are at most ``BURST_GAP_SECONDS`` apart."""
    card_window = Window.partitionBy("card").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (F.col("first_time") - max_previous_end).cast(
        "bigint"
    ) > BURST_GAP_SECONDS
    return (
        sessions.withColumn("begins", is_new_session)
        .withColumn("session", F.count_if("begins").over(card_window))
        .groupBy("card", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
