"""Exactly-once incremental loading of input that arrives in units such as runs, files or loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.operators.joins import lookup_join
from acopio.session import run_in_parallel
from acopio.sources.store import Snapshot, StoredTable, Transaction, transaction

DEFAULT_INCREMENTS = 2


def ledger_table(unit_col: str) -> StoredTable:
    """Return the ledger table that tracks which units have been loaded into a store."""
    return StoredTable("ledger", f"{unit_col} bigint")


def split_pending_increments(
    df: DataFrame, unit_col: str, processed_df: DataFrame, num_increments: int
) -> list[DataFrame]:
    """Split the rows of units not in ``processed_df`` into ascending ranges of whole units.

    Range filters are pushed down to the file scan. Returns fewer than ``num_increments``
    DataFrames if there are not enough pending units.
    """
    processed_df = processed_df.select(unit_col)
    pending_df = (
        df.select(unit_col).distinct().join(processed_df, unit_col, "left_anti")
    )
    percentiles = [step / num_increments for step in range(1, num_increments + 1)]
    min_id, max_id, boundaries = pending_df.agg(
        F.min(unit_col), F.max(unit_col), F.percentile_approx(unit_col, percentiles)
    ).first()
    if min_id is None:
        return []
    ends = sorted(
        {boundary for boundary in boundaries[:-1] if min_id <= boundary < max_id}
        | {max_id}
    )
    starts = [min_id, *(end + 1 for end in ends[:-1])]
    range_filters = [
        F.col(unit_col).between(start, end) for start, end in zip(starts, ends)
    ]
    return [
        lookup_join(
            df.where(in_range), processed_df.where(in_range), unit_col, "left_anti"
        )
        for in_range in range_filters
    ]


def load_incrementally(
    df: DataFrame,
    unit_col: str,
    store_dir: str,
    apply_increment: Callable[[Transaction, DataFrame], None],
    num_increments: int = DEFAULT_INCREMENTS,
) -> None:
    """Call ``apply_increment`` on the rows of units not yet recorded in the store's ledger.

    Each increment is committed atomically with its ledger entries, so an interruption loses at
    most one increment of work and reruns are idempotent.
    """
    spark = df.sparkSession
    ledger = ledger_table(unit_col)
    processed_df = Snapshot(spark, store_dir).read(ledger)

    def load_increment(increment: DataFrame) -> None:
        with transaction(spark, store_dir) as txn:
            run_in_parallel(
                spark,
                lambda: apply_increment(txn, increment),
                lambda: txn.append(ledger, increment.select(unit_col).distinct()),
            )

    for increment in split_pending_increments(
        df, unit_col, processed_df, num_increments
    ):
        load_increment(increment)
