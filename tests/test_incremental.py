"""Test that stores reach the same final state regardless of batching, interruptions or replays."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from acopio.batch.ingest import LOADED_FILES, ingest_deliveries, define_records_table
from acopio.batch.layout import Field, get_sheet_fields
from acopio.batch.records import fields_to_array, concat_values
from acopio.batch.transactions import upsert_transactions
from acopio.catalog.history import record_history
from acopio.catalog.stores import refresh_catalogs, upsert_tracks
from acopio.operators.increments import split_pending_increments
from acopio.plain_sql import load_plain_sql
from acopio.sales import loading
from acopio.sources.store import Snapshot, Transaction
from acopio.sources.tables import local_table, read_table, read_tables
from tests.support import (
    assert_same_rows,
    make_detail_line,
    make_batch_with_header_and_trailer,
    collect_sorted_rows,
    run_sql,
    make_table,
)


def ingest(files, store_dir, data_dir):
    lines, workbook = read_tables(
        files.sparkSession, data_dir, "batch_lines", "layout_rows"
    )
    fields = get_sheet_fields(workbook)
    stored_df = ingest_deliveries(files, lines, fields, store_dir)
    return stored_df.select(
        "file_name", "line_no", "file_id", concat_values(fields_to_array(fields))
    )


def append(incoming, store_dir, data_dir):
    loading.init_sales_store(
        read_table(incoming.sparkSession, data_dir, "ventas"), store_dir
    )
    loading.append_loads(incoming, store_dir)
    return loading.read_load_results(incoming.sparkSession, store_dir)


def merge(incoming, store_dir, data_dir):
    sales, customers = read_tables(
        incoming.sparkSession, data_dir, "ventas", "clientes"
    )
    loading.init_city_month_store(sales, customers, store_dir)
    return loading.merge_loads_into_city_month(incoming, customers, store_dir)


def adapt_standalone_job(job):
    return lambda df, store_dir, _: job(df, store_dir)


# Job name -> (job, source table, filter for the initial batch). Where load order does not
# matter, the filter selects later runs, files or loads so they arrive out of order.
JOBS = {
    "catalog_refresh": (
        adapt_standalone_job(refresh_catalogs),
        "search_pages",
        "run_id = 2",
    ),
    "catalog_track_upsert": (
        adapt_standalone_job(upsert_tracks),
        "search_pages",
        "run_id = 2",
    ),
    "catalog_listing_history": (
        adapt_standalone_job(record_history),
        "search_pages",
        "run_id = 2",
    ),
    "batch_transaction_upsert": (
        adapt_standalone_job(upsert_transactions),
        "batch_lines",
        "file_id = 3",
    ),
    "batch_incremental_ingest": (ingest, "batch_files", "file_id IN (3, 9)"),
    "sales_city_month_merge": (merge, "ventas_carga", "load_id > 9"),
    "sales_append_load": (append, "ventas_carga", "load_id = 7"),
}


@pytest.mark.parametrize("name", JOBS)
def test_store_recovers_from_interrupted_commit_and_replay_is_idempotent(
    spark, data_dirs, tmp_path, name
):
    def interrupt_commit(_):
        raise KeyboardInterrupt

    job, source_table, initial_filter = JOBS[name]
    data_dir = data_dirs["awkward"]
    store_dir = str(tmp_path)
    source_df = read_table(spark, data_dir, source_table)
    initial_rows = collect_sorted_rows(
        job(source_df.where(initial_filter), store_dir, data_dir)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "_commit", interrupt_commit)
        job(source_df, store_dir, data_dir)
    assert (
        collect_sorted_rows(job(source_df.where(initial_filter), store_dir, data_dir))
        == initial_rows
    )

    _, expected = run_sql(data_dir, load_plain_sql(name))
    assert_same_rows(job(source_df, store_dir, data_dir), expected)
    version = Snapshot(spark, store_dir).version
    assert_same_rows(job(source_df, store_dir, data_dir), expected)
    assert Snapshot(spark, store_dir).version == version


def test_increments_cover_each_pending_unit_once_in_order(spark):
    units = [-5, 1, 2, 3, 2**53 + 1, 2**53 + 2, 2**62 + 1, 2**63 - 1]
    df = local_table(spark, [(unit,) for unit in units * 2], "unit bigint")
    increments = split_pending_increments(
        df, "unit", df.where("unit = 2").distinct(), 3
    )
    assert len(increments) == 3
    assert [
        unit
        for increment in increments
        for (unit,) in collect_sorted_rows(increment.distinct())
    ] == [unit for unit in units if unit != 2]


def test_loaded_files_has_record_counts_for_superseded_and_empty_files(spark, tmp_path):
    file_rows = [(n, name, None, None, None) for n, name in enumerate("aabb")]
    files = make_table(spark, "batch_files", file_rows)
    lines = make_table(
        spark,
        "batch_lines",
        make_batch_with_header_and_trailer(0, "x", "y")
        + make_batch_with_header_and_trailer(1, "z", " ")
        + make_batch_with_header_and_trailer(2, "w"),
    )
    stored_df = ingest_deliveries(
        files, lines, [Field("value", 1, 1)], str(tmp_path), increments=4
    )
    assert collect_sorted_rows(stored_df) == [("a", 2, 1, "z")]
    loaded_files = (
        Snapshot(spark, str(tmp_path))
        .read(LOADED_FILES)
        .select("file_id", F.col("records"))
    )
    assert collect_sorted_rows(loaded_files) == [(0, 2), (1, 1), (2, 1), (3, 0)]


def test_redelivery_defers_compaction_until_most_records_are_superseded(
    spark, tmp_path
):
    def ingest_up_to(max_file_id: int):
        current_df = ingest_deliveries(
            files.where(f"file_id <= {max_file_id}"), lines, fields, store_dir, 1
        )
        stored_df = Snapshot(spark, store_dir).read(define_records_table(fields))
        return sorted(row.file_id for row in current_df.collect()), stored_df

    fields = [Field("value", 1, 1)]
    store_dir = str(tmp_path)
    file_rows = [(n, name, None, None, None) for n, name in enumerate("abcab")]
    files = make_table(spark, "batch_files", file_rows)
    lines = make_table(
        spark,
        "batch_lines",
        [line for n in range(5) for line in make_batch_with_header_and_trailer(n, "x")],
    )
    _, first_snapshot = ingest_up_to(2)
    current_file_ids, second_snapshot = ingest_up_to(3)
    assert current_file_ids == [1, 2, 3] and set(first_snapshot.inputFiles()) < set(
        second_snapshot.inputFiles()
    )
    current_file_ids, third_snapshot = ingest_up_to(4)
    assert (
        current_file_ids
        == sorted(row.file_id for row in third_snapshot.collect())
        == [2, 3, 4]
    )


def test_transactions_are_evenly_partitioned_and_correction_rewrites_no_files(
    spark, data_dirs, tmp_path
):
    lines = read_table(spark, data_dirs["sample"], "batch_lines")
    stored_df = upsert_transactions(lines, str(tmp_path), increments=1)
    file_paths = stored_df.select(F.input_file_name()).collect()
    partition_sizes = Counter(Path(file_path).parent for (file_path,) in file_paths)
    assert len(partition_sizes) > 1 and max(partition_sizes.values()) < 1.2 * min(
        partition_sizes.values()
    )

    correction = make_table(
        spark,
        "batch_lines",
        make_batch_with_header_and_trailer(
            2**62, make_detail_line(stored_df.first().txn_ref, cents=7)
        ),
    )
    corrected_df = upsert_transactions(correction, str(tmp_path))
    (added_file,) = set(corrected_df.inputFiles()) ^ set(stored_df.inputFiles())
    assert (
        spark.read.parquet(added_file).count() == 1
        and corrected_df.count() == stored_df.count()
    )
