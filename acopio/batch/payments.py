"""Payment analytics on current transactions: merchant settlement and reconciliation checks.

Each function takes a table with one row per ``txn_ref``, such as the output of
``get_current_transactions`` or the stored table that ``upsert_transactions`` maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.batch.transactions import IS_APPROVED, IS_PURCHASE, IS_REFUND
from acopio.functions.calendar import epoch_seconds
from acopio.functions.money import to_cents
from acopio.operators.graph import trace_to_roots
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import with_lag
from acopio.sales.star import with_amount
from acopio.sources.outputs import write_table
from acopio.sources.scratch import materialize

DOUBLE_CHARGE_SECONDS = 120
SALES_CURRENCY = "COP"


def compute_merchant_settlement(transactions: DataFrame) -> DataFrame:
    """Compute daily approved totals and the running balance per merchant and currency.

    The window runs over daily totals, so even the largest merchant has only one row per day.
    """
    balance_window = Window.partitionBy("merchant", "currency").orderBy("txn_date")
    return (
        transactions.groupBy(
            "merchant", "currency", F.to_date("txn_time").alias("txn_date")
        )
        .agg(
            F.expr(f"count_if({IS_APPROVED}) AS approved"),
            F.expr(f"count(*) - count_if({IS_APPROVED}) AS declined"),
            F.expr(f"sum(IF({IS_APPROVED} AND cents > 0, cents, 0)) AS charged_cents"),
            F.expr(f"sum(IF({IS_APPROVED} AND cents < 0, cents, 0)) AS returned_cents"),
        )
        .withColumn("net_cents", F.expr("charged_cents + returned_cents"))
        .withColumn("balance_cents", F.sum("net_cents").over(balance_window))
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match approved refunds to purchases as ``partial``, ``full``, ``excess`` or ``no_purchase``.

    Refunds are keyed by ``parent_ref`` and purchases by ``txn_ref``, so a single aggregation
    matches them without a join.
    """
    status_expr = """CASE WHEN purchase_cents IS NULL THEN 'no_purchase'
                     WHEN refunded_cents < purchase_cents THEN 'partial'
                     WHEN refunded_cents = purchase_cents THEN 'full'
                     ELSE 'excess' END"""
    return (
        transactions.where(f"{IS_APPROVED} AND ({IS_REFUND} OR {IS_PURCHASE})")
        .groupBy(F.expr(f"IF({IS_REFUND}, parent_ref, txn_ref) AS parent_ref"))
        .agg(
            F.expr(f"count_if({IS_REFUND}) AS refunds"),
            F.expr(f"-sum(IF({IS_REFUND}, cents, 0)) AS refunded_cents"),
            F.expr(f"max(IF({IS_PURCHASE}, cents, NULL)) AS purchase_cents"),
        )
        .where("refunds > 0")
        .withColumn("status", F.expr(status_expr))
    )


def find_double_charges(
    transactions: DataFrame, max_gap_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find approved purchases repeating a card, merchant and amount within ``max_gap_seconds``."""
    charge_key = ["card", "merchant", "currency", "cents"]
    purchases = (
        transactions.where(f"{IS_APPROVED} AND {IS_PURCHASE}")
        .dropna(subset=charge_key)
        .select(
            *charge_key, epoch_seconds(F.col("txn_time")).alias("second"), "txn_ref"
        )
    )
    with_previous = with_lag(
        purchases,
        charge_key,
        ["second", "txn_ref"],
        previous_ref="txn_ref",
        previous_second="second",
    )
    return with_previous.selectExpr(
        "txn_ref",
        "previous_ref",
        "second - previous_second AS seconds_apart",
        "card",
        "merchant",
        "cents",
    ).where(F.col("seconds_apart") <= max_gap_seconds)


def resolve_dispute_chains(transactions: DataFrame) -> DataFrame:
    """Return the root transaction and chain depth for each transaction with a ``parent_ref``.

    ``ending`` is ``root`` if the chain resolves to a root, otherwise ``missing`` or ``cycle``.
    """
    edges = materialize(
        transactions.selectExpr("txn_ref AS node", "parent_ref AS parent", "cents")
    )
    chains = trace_to_roots(edges)
    roots = edges.where("parent IS NULL").selectExpr(
        "node AS root", "cents AS root_cents"
    )
    return lookup_join(chains, roots, "root", "left").selectExpr(
        "node AS txn_ref",
        "ending",
        "root AS root_ref",
        "root_cents",
        "int(depth) AS depth",
    )


def reconcile_sales(
    transactions: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare the total card payments for each sale with the amount due."""
    payment_totals = (
        transactions.where(f"{IS_APPROVED} AND {IS_PURCHASE} AND id_venta IS NOT NULL")
        .where(F.col("currency") == SALES_CURRENCY)
        .groupBy("id_venta")
        .agg(F.count("*").alias("payments"), F.sum("cents").alias("paid_cents"))
    )
    known_sales = sales.selectExpr(
        "id_venta", "id_producto", "cantidad", "true AS sale_known"
    )
    payments_with_sales = materialize(
        payment_totals.join(known_sales, "id_venta", "left")
    )
    status_expr = """CASE WHEN sale_known IS NULL THEN 'unknown_sale'
                     WHEN due_cents IS NULL THEN 'unpriced'
                     WHEN paid_cents = due_cents THEN 'matched'
                     WHEN paid_cents > due_cents THEN 'overpaid'
                     ELSE 'underpaid' END AS status"""
    return (
        with_amount(payments_with_sales, products, how="left")
        .withColumn("due_cents", to_cents(F.col("amount")).cast("bigint"))
        .selectExpr("id_venta", "payments", "paid_cents", "due_cents", status_expr)
    )


def publish_payment_exceptions(
    transactions: DataFrame, sales: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Run ``reconcile_sales``, write unmatched rows to ``payment_exceptions``, return all rows."""
    reconciled = reconcile_sales(transactions, sales, products)
    write_table(
        reconciled.where("status != 'matched'"), output_dir, "payment_exceptions"
    )
    return reconciled
