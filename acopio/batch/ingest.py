"""Incremental ingestion into a wide table, where a redelivered file supersedes earlier versions.

Loads are append-only. The ledger identifies superseded files, whose records are filtered out on
read until they make up enough of their increment to justify rewriting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.batch.layout import Field
from acopio.batch.records import parse_fields, filter_record_lines, build_wide_schema
from acopio.functions.text import quoted
from acopio.operators.increments import DEFAULT_INCREMENTS, split_pending_increments
from acopio.operators.joins import lookup_join
from acopio.sources.scratch import materialize, materialize_with_metrics
from acopio.sources.store import Snapshot, StoredTable, Transaction, transaction

LOADED_FILES = StoredTable(
    "ledger", "file_id bigint, file_name string, increment bigint, records bigint"
)
PURGED_FILES = StoredTable("purged", "file_id bigint")


def define_records_table(fields: Sequence[Field]) -> StoredTable:
    """Define the table of records from all loaded, unpurged files, partitioned by increment."""
    return StoredTable(
        "records",
        build_wide_schema(
            "file_name string, line_no bigint, file_id bigint, increment bigint", fields
        ),
        {"load": "increment"},
    )


def ingest_deliveries(
    files: DataFrame,
    lines: DataFrame,
    fields: Sequence[Field],
    store_dir: str,
    increments: int = DEFAULT_INCREMENTS,
    purge_threshold: float = 0.5,
) -> DataFrame:
    """Load the ``files`` not yet in the store's ledger and return the current records.

    Records and ledger are committed atomically. An increment is rewritten without its superseded
    records once their fraction exceeds ``purge_threshold``.
    """
    spark = files.sparkSession
    loaded_files = Snapshot(spark, store_dir).read(LOADED_FILES)
    for pending_files in split_pending_increments(
        files, "file_id", loaded_files, increments
    ):
        with transaction(spark, store_dir) as store:
            _load_new_files(store, pending_files, lines, fields)
            _purge_superseded_files(store, fields, purge_threshold)
    return get_current_records(Snapshot(spark, store_dir), fields)


def get_current_records(store: Snapshot, fields: Sequence[Field]) -> DataFrame:
    """Return the records of the highest ``file_id`` per file name, regardless of load order."""
    superseded_ids = materialize(
        _get_stored_files(store).where("replaced").select("file_id")
    )
    table = define_records_table(fields)
    records = lookup_join(store.read(table), superseded_ids, "file_id", "left_anti")
    return records.select(*map(quoted, table.columns)).drop("increment")


def _load_new_files(
    store: Transaction, files: DataFrame, lines: DataFrame, fields: Sequence[Field]
) -> None:
    table = define_records_table(fields)
    increment = store.version + 1
    new_files, metrics = materialize_with_metrics(
        files.selectExpr("file_id", "file_name", f"{increment}L AS increment"),
        first=F.min("file_id"),
        last=F.max("file_id"),
    )
    lines = lines.where(F.col("file_id").between(metrics["first"], metrics["last"]))
    new_records = lookup_join(
        filter_record_lines(lines, fields), new_files, "file_id", skew_of=lines
    )
    store.append(table, new_records, widen=lambda df: parse_fields(df, fields))
    written_records = store.read(table, {f"/load={increment}"})
    counts = written_records.groupBy("file_id").agg(F.count("*").alias("records"))
    store.append(LOADED_FILES, new_files.join(counts, "file_id", "left").fillna(0))


def _get_stored_files(store: Snapshot) -> DataFrame:
    """Return the ledger rows of unpurged files, flagging superseded ones as ``replaced``."""
    files = store.read(LOADED_FILES)
    latest_ids = (
        files.groupBy("file_name")
        .agg(F.max("file_id").alias("latest"))
        .select("latest")
    )
    return (
        files.join(store.read(PURGED_FILES), "file_id", "left_anti")
        .join(latest_ids, F.expr("file_id = latest"), "left")
        .select(*files.columns, F.isnull("latest").alias("replaced"))
    )


def _purge_superseded_files(
    store: Transaction, fields: Sequence[Field], threshold: float
) -> None:
    table = define_records_table(fields)
    files = materialize(_get_stored_files(store))
    exceeds_threshold = F.expr(
        f"sum(IF(replaced, records, 0)) > {threshold}D * sum(records) AS due"
    )
    stale_increments = files.groupBy("increment").agg(exceeds_threshold).where("due")
    files_to_purge, partitions = store.locate(
        table, lookup_join(files.where("replaced"), stale_increments, "increment")
    )
    if partitions:
        file_ids = files_to_purge.select("file_id")
        store.rewrite(
            table,
            lambda df: lookup_join(df, file_ids, "file_id", "left_anti"),
            partitions,
        )
        store.append(PURGED_FILES, file_ids)
