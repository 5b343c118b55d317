"""Monthly close of the merchant ledger, posting late and corrected transactions as adjustments.

Closes are computed incrementally. Each transaction version takes effect at the first close that
follows its arrival and covers its month, and stays in effect until a close sees a later version.
It is posted once when it takes effect and reversed once when it is superseded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.batch.transactions import IS_APPROVED, get_valid_details
from acopio.functions.calendar import month_label, month_start
from acopio.operators.increments import DEFAULT_INCREMENTS
from acopio.operators.joins import lookup_join
from acopio.sources.scratch import materialize_with_metrics, scratch_scope
from acopio.sources.store import Snapshot, StoredTable, transaction

CLOSING_DAY = 6

LEDGER = StoredTable(
    "ledger",
    "close_month string, merchant string, currency string, txn_month string, entry string, "
    "approved bigint, net_cents bigint",
    {"close": "close_month"},
)


def build_ledger_entries(
    files: DataFrame, lines: DataFrame, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Return each close's change in approved totals per merchant, currency and month.

    A month closes at the start of ``closing_day`` in the following month, and includes the files
    received before that cutoff.
    """
    if not 1 <= closing_day <= 28:
        raise ValueError("the closing day must be one that every month has")
    first_close = month_start(F.date_sub(F.to_date("received_at"), closing_day - 1))
    arrivals = files.select("file_id", first_close.alias("known"))
    version = F.struct(
        "file_id",
        "line_no",
        "merchant",
        "currency",
        "response",
        "cents",
        month_start(F.to_date("txn_time")).alias("txn_month"),
    )
    # Each window partition has at most one row per month, however often a txn_ref was sent.
    txn_window = Window.partitionBy("txn_ref").orderBy("known")
    effective_versions = (
        lookup_join(get_valid_details(lines), arrivals, "file_id", skew_of=lines)
        .groupBy("txn_ref", "known")
        .agg(F.max(version).alias("version"))
        .withColumn("standing", F.max("version").over(txn_window))
        .where("version = standing")
        .withColumn("superseded", F.lead("known").over(txn_window))
        .select(
            "version.*",
            F.greatest("known", "version.txn_month").alias("due"),
            "superseded",
        )
        .where(f"{IS_APPROVED} AND (superseded IS NULL OR due < superseded)")
    )
    return _aggregate_postings(
        effective_versions.selectExpr(
            "*", "stack(2, due, 1, superseded, -1) AS (close, approved)"
        )
        .where("close IS NOT NULL")
        .withColumns(
            {"close_month": month_label("close"), "txn_month": month_label("txn_month")}
        )
        .withColumn("net_cents", F.expr("approved * cents"))
    )


def _aggregate_postings(postings: DataFrame) -> DataFrame:
    return (
        postings.groupBy("close_month", "merchant", "currency", "txn_month")
        .agg(F.sum("approved").alias("approved"), F.sum("net_cents").alias("net_cents"))
        .where("approved != 0 OR net_cents != 0")
        .withColumn(
            "entry", F.expr("IF(close_month = txn_month, 'original', 'adjustment')")
        )
        .select(*LEDGER.columns)
    )


def _get_unposted_entries(entries: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the entries not yet posted to the ledger.

    Differences in closed months, e.g. from a backdated delivery, roll forward to the next close.
    """
    if not snapshot.version:
        return entries
    first_open = month_label(
        F.add_months(F.lit(snapshot.properties["closed_through"] + "-01"), 1)
    )
    reversals = snapshot.read(LEDGER).withColumns(
        {n: -F.col(n) for n in ("approved", "net_cents")}
    )
    differences = entries.unionByName(reversals)
    return _aggregate_postings(
        differences.withColumn("close_month", F.greatest("close_month", first_open))
    )


def close_months(
    files: DataFrame,
    lines: DataFrame,
    store_dir: str,
    through: date | None = None,
    closing_day: int = CLOSING_DAY,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Close the months after the last completed close and return the stored ledger.

    Months are closed up to and including that of ``through``, or by default the last month with
    pending entries. Each increment's rows are committed atomically with the ``closed_through``
    watermark and are immutable afterwards.
    """
    spark = files.sparkSession
    snapshot = Snapshot(spark, store_dir)
    if snapshot.properties.get("closing_day", closing_day) != closing_day:
        raise ValueError(
            f"these books close on day {snapshot.properties['closing_day']}"
        )
    pending, months = (
        _get_unposted_entries(
            build_ledger_entries(files, lines, closing_day), snapshot
        ),
        set(),
    )
    if through is not None:
        last_month = through.isoformat()[:7]
        pending = pending.where(F.col("close_month") <= last_month)
        months = (
            {last_month}
            if last_month > snapshot.properties.get("closed_through", "")
            else set()
        )

    with scratch_scope(spark):
        pending, metrics = materialize_with_metrics(
            pending, months=F.collect_set("close_month")
        )
        months = sorted(months.union(metrics["months"]))
        batch_size = max(1, -(-len(months) // increments))
        for batch_months in (
            months[i : i + batch_size] for i in range(0, len(months), batch_size)
        ):
            with transaction(spark, store_dir) as store:
                store.append(
                    LEDGER, pending.where(F.col("close_month").isin(batch_months))
                )
                store.properties.update(
                    closed_through=batch_months[-1], closing_day=closing_day
                )
    return Snapshot(spark, store_dir).read(LEDGER)
