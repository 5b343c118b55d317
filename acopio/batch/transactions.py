"""Parse batch detail lines into typed card transactions and deduplicate to the latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acopio.batch.records import drop_header_and_trailer
from acopio.functions.calendar import month_label, parse_compact_time
from acopio.functions.text import blank_to_null
from acopio.operators.increments import DEFAULT_INCREMENTS, load_incrementally
from acopio.session import run_in_parallel
from acopio.sources.outputs import write_table
from acopio.sources.scratch import materialize
from acopio.sources.store import (
    Snapshot,
    StoredTable,
    Transaction,
    bucket_partition_expr,
)

# Start and end position (1-based, inclusive) of each field in a detail line.
DETAIL_POSITIONS = {
    "txn_ref": (10, 23),
    "txn_time": (24, 37),
    "kind": (38, 39),
    "parent_ref": (40, 53),
    "cents": (54, 67),
    "currency": (68, 70),
    "response": (71, 72),
    "card": (73, 88),
    "merchant": (89, 98),
    "id_venta": (135, 149),
}
DETAIL_VALUES = tuple(name for name in DETAIL_POSITIONS if name != "txn_ref")

IS_APPROVED = "response = '00'"
IS_PURCHASE = "kind = 'CP'"
IS_REFUND = "kind = 'DV'"


def is_detail() -> Column:
    return F.col("line_text").startswith("DT")


def _extract_field(name: str) -> Column:
    start, end = DETAIL_POSITIONS[name]
    return F.substring("line_text", start, end - start + 1)


def _parse_integer(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def _parse_signed_cents(text: Column) -> Column:
    return _parse_integer(text, "^[+-][0-9]{13}")


def parse_detail_cents() -> Column:
    """Parse the amount in ``line_text``, returning null unless it is a sign and 13 digits."""
    return _parse_signed_cents(_extract_field("cents"))


def parse_details(lines: DataFrame) -> DataFrame:
    """Parse detail lines into typed columns with a ``status``, skipping headers and trailers.

    Unparseable values become null. The status is ``no_ref``, ``bad_time`` or ``bad_amount`` for
    the first required field that is null, and ``ok`` otherwise. ``line_text`` is retained.
    """
    string_cols = {
        name: blank_to_null(_extract_field(name)) for name in DETAIL_POSITIONS
    }
    status_expr = """CASE WHEN txn_ref IS NULL THEN 'no_ref' WHEN txn_time IS NULL THEN 'bad_time'
                     WHEN cents IS NULL THEN 'bad_amount' ELSE 'ok' END AS status"""
    details = (
        lines.where(is_detail())
        .withColumns(string_cols)
        .withColumns(
            {
                "txn_time": parse_compact_time(F.col("txn_time")),
                "cents": _parse_signed_cents(F.col("cents")),
                "id_venta": _parse_integer(F.col("id_venta"), "^[0-9]{15}"),
            }
        )
        .selectExpr("file_id", "line_no", status_expr, *DETAIL_POSITIONS, "line_text")
    )
    return drop_header_and_trailer(details, lines)


def get_valid_details(lines: DataFrame) -> DataFrame:
    """Return the rows from ``parse_details`` whose status is ``ok``."""
    return parse_details(lines).dropna(subset=["txn_ref", "txn_time", "cents"])


def publish_typed_details(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid detail records to ``transactions`` and invalid ones to ``rejected_details``.

    Valid rows are partitioned by month, and rejected rows keep their raw line. Returns the union
    of both tables, read back from storage.
    """
    details = parse_details(lines)
    output_cols = details.drop("line_text").columns
    rejected_line = F.expr("IF(status = 'ok', NULL, line_text)")
    details = materialize(details.withColumn("line_text", rejected_line))
    month = month_label("txn_time").alias("txn_month")
    valid_details = details.where("status = 'ok'").select(*output_cols, month)
    stored_valid, stored_rejected = run_in_parallel(
        lines.sparkSession,
        lambda: write_table(valid_details, output_dir, "transactions", ["txn_month"]),
        lambda: write_table(
            details.where("status != 'ok'"), output_dir, "rejected_details"
        ),
    )
    return stored_valid.select(*output_cols).unionByName(
        stored_rejected.select(*output_cols)
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest row per ``txn_ref`` by ``(file_id, line_no)`` and sum ``versions``."""
    value_cols = [
        name for name in versions.columns if name not in ("txn_ref", "versions")
    ]
    return (
        versions.groupBy("txn_ref")
        .agg(
            F.max_by(F.struct(*value_cols), F.struct("file_id", "line_no")).alias(
                "latest"
            ),
            F.sum("versions").alias("versions"),
        )
        .select("txn_ref", "latest.*", "versions")
    )


def get_current_transactions(lines: DataFrame, *value_cols: str) -> DataFrame:
    """Return the most recently delivered valid detail record for each ``txn_ref``.

    Pass ``value_cols`` to select a subset of columns and avoid parsing and shuffling the rest.
    All columns are returned by default.
    """
    value_cols = value_cols or DETAIL_VALUES
    return latest_versions(
        get_valid_details(lines).selectExpr(
            "txn_ref", "file_id", "line_no", *value_cols, "1L AS versions"
        )
    )


TRANSACTIONS = StoredTable(
    "transactions",
    "txn_ref string, file_id bigint, line_no bigint, txn_time timestamp_ntz, kind string, "
    "parent_ref string, cents bigint, currency string, response string, card string, "
    "merchant string, id_venta bigint, versions bigint",
    {"bucket": bucket_partition_expr("txn_ref")},
    combine=latest_versions,
    ordered_by="txn_ref",
)


def upsert_transactions(
    lines: DataFrame, store_dir: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Upsert transactions from files not yet in the store's ledger and return the updated table.

    Versions are ordered by ``(file_id, line_no)``, so files may arrive out of order.
    """

    def upsert_increment(store_txn: Transaction, new_lines: DataFrame) -> None:
        store_txn.append(TRANSACTIONS, get_current_transactions(new_lines))

    load_incrementally(lines, "file_id", store_dir, upsert_increment, increments)
    return Snapshot(lines.sparkSession, store_dir).read(TRANSACTIONS)
