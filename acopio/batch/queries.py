"""Batch-file queries that run on a directory of Parquet tables with default parameters.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To keep the output,
call the underlying functions with your own output directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.batch import (
    deliveries,
    history,
    payments,
    profiling,
    records,
    rewriting,
    transactions,
)
from acopio.batch.anomalies import rank_anomalies
from acopio.batch.closing import close_months
from acopio.batch.inference import infer_layout
from acopio.batch.ingest import ingest_deliveries
from acopio.batch.layout import BODY_SHEET, Field, get_sheet_fields, validate_layout
from acopio.batch.repair import repair_encoding
from acopio.sources.outputs import write_table
from acopio.sources.scratch import scratch_folder
from acopio.sources.tables import read_table, read_tables


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_lines")


def _read_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "batch_files", "batch_lines")


def _read_fields(
    spark: SparkSession, data_dir: str, sheet: str = BODY_SHEET
) -> list[Field]:
    return get_sheet_fields(read_table(spark, data_dir, "layout_rows"), sheet)


def _read_transactions(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return transactions.get_current_transactions(_read_lines(spark, data_dir), *values)


def layout_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields declared in the layout workbook with their validation status."""
    return validate_layout(read_table(spark, data_dir, "layout_rows"))


def layout_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit layout coverage against the data at each character position."""
    return profiling.audit_positions(
        _read_lines(spark, data_dir), _read_fields(spark, data_dir)
    )


def layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a layout from the raw lines."""
    return infer_layout(_read_lines(spark, data_dir))


def batch_parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records to a wide string table and return their null counts and concatenated values."""
    fields = _read_fields(spark, data_dir)
    parsed = records.parse_records(_read_lines(spark, data_dir), fields)
    stored = write_table(parsed, scratch_folder(spark, "records"), "records")
    return stored.select(
        *records.LINE_KEY, records.fields_to_array(fields).alias("cut")
    ).select(
        *records.LINE_KEY,
        F.expr("size(cut) - size(array_compact(cut)) AS null_fields"),
        records.concat_values("cut"),
    )


def batch_custom_extract(
    spark: SparkSession,
    data_dir: str,
    sheet: str = "Extract",
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Parse the lines with the given layout sheet and return one row per value."""
    fields = _read_fields(spark, data_dir, sheet)
    return records.extract_values(_read_lines(spark, data_dir), fields, null_tokens)


def batch_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incrementally and return the stored records of the latest delivery per file name."""
    fields = _read_fields(spark, data_dir)
    files, lines = _read_deliveries(spark, data_dir)
    stored = ingest_deliveries(files, lines, fields, scratch_folder(spark, "ingest"))
    concatenated = records.concat_values(records.fields_to_array(fields))
    return stored.select("file_name", "line_no", "file_id", concatenated)


def batch_write_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each batch as a clean fixed-width file with new control totals and read it back."""
    output_path = rewriting.write_fixed_width(
        _read_lines(spark, data_dir),
        _read_fields(spark, data_dir),
        scratch_folder(spark, "fixed-width"),
    )
    return rewriting.read_fixed_width(spark, output_path)


def batch_encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair records sent as UTF-8, write all records and return each with its repair status."""
    fields = _read_fields(spark, data_dir)
    stored = repair_encoding(
        _read_lines(spark, data_dir), fields, scratch_folder(spark, "repair")
    )
    concatenated = records.concat_values(records.fields_to_array(fields))
    return stored.select(*records.LINE_KEY, "status", "fields_changed", concatenated)


def batch_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the line types in each delivered file."""
    return deliveries.build_file_report(
        *_read_deliveries(spark, data_dir), _read_fields(spark, data_dir)
    )


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's detail records against the control totals in its trailer."""
    output_dir = scratch_folder(spark, "control")
    return deliveries.quarantine_unbalanced_files(
        _read_lines(spark, data_dir), output_dir
    )


def batch_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate detail records by sequence number."""
    return deliveries.find_sequence_gaps(_read_lines(spark, data_dir))


def batch_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate the content of an earlier file."""
    return deliveries.find_duplicate_files(*_read_deliveries(spark, data_dir))


def batch_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each file's lines against the previous delivery with the same file name."""
    return deliveries.diff_redeliveries(*_read_deliveries(spark, data_dir))


def batch_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact value statistics for each field."""
    return profiling.profile_fields(
        _read_lines(spark, data_dir), _read_fields(spark, data_dir)
    )


def batch_field_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per field and delivery month."""
    return profiling.estimate_field_cardinality(
        *_read_deliveries(spark, data_dir), _read_fields(spark, data_dir)
    )


def batch_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all records by how malformed or anomalous they appear."""
    return rank_anomalies(_read_lines(spark, data_dir), _read_fields(spark, data_dir))


def batch_typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed detail records, writing valid ones by month and quarantining the rest."""
    output_dir = scratch_folder(spark, "typed")
    return transactions.publish_typed_details(_read_lines(spark, data_dir), output_dir)


def batch_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the latest version of each transaction and return the stored table."""
    store_dir = scratch_folder(spark, "upsert")
    return transactions.upsert_transactions(_read_lines(spark, data_dir), store_dir)


def batch_merchant_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals and the running balance per merchant and currency."""
    required_cols = ("txn_time", "cents", "currency", "response", "merchant")
    return payments.compute_merchant_settlement(
        _read_transactions(spark, data_dir, *required_cols)
    )


def batch_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchants' month-end close ledger, with late-arriving changes as adjustments."""
    return close_months(
        *_read_deliveries(spark, data_dir), scratch_folder(spark, "books")
    )


def batch_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their original purchases."""
    required_cols = ("kind", "parent_ref", "cents", "response")
    return payments.match_refunds(_read_transactions(spark, data_dir, *required_cols))


def batch_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that were charged again within two minutes."""
    required_cols = (
        "txn_time",
        "kind",
        "cents",
        "currency",
        "response",
        "card",
        "merchant",
    )
    return payments.find_double_charges(
        _read_transactions(spark, data_dir, *required_cols)
    )


def batch_dispute_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of refunds and chargebacks to its root transaction."""
    return payments.resolve_dispute_chains(
        _read_transactions(spark, data_dir, "parent_ref", "cents")
    )


def batch_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile card payments with the sales they reference."""
    card_txns = _read_transactions(
        spark, data_dir, "kind", "cents", "currency", "response", "id_venta"
    )
    sales_tables = read_tables(spark, data_dir, "ventas", "productos")
    return payments.publish_payment_exceptions(
        card_txns, *sales_tables, scratch_folder(spark, "reconciliation")
    )


def batch_header_trailer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sender, date and totals from each file's header and trailer."""
    layouts = (_read_fields(spark, data_dir, sheet) for sheet in ("Header", "Tail"))
    return records.extract_header_trailer_values(_read_lines(spark, data_dir), *layouts)


def batch_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery lag in days for each month's transactions."""
    return history.compute_delivery_lag(*_read_deliveries(spark, data_dir))


def batch_transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction values that were changed by later deliveries."""
    return history.find_corrections(_read_lines(spark, data_dir))
