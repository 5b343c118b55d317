"""Streaming jobs that incrementally update sales aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acopio.functions.money import MONEY_TYPE
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import top_per_group
from acopio.sales.loading import REJECTED_SALES, validate_incoming
from acopio.sales.reports import (
    TOP_PRODUCTS,
    order_by_units_desc,
    spend_by_customer,
    units_by_product,
)
from acopio.sales.star import filter_dated_sales, total_amount, with_amount_and_city
from acopio.session import run_in_parallel
from acopio.sources.scratch import materialize
from acopio.sources.store import (
    StoredTable,
    Transaction,
    bucket_partition_expr,
    period_partition_expr,
    make_sum_combiner,
)
from acopio.streaming.feed import write_stream_to_store, deduplicate_with_state

LATE_AFTER_DAYS = 7
WINDOW_WEEKS = 4

CUSTOMER_SPEND = StoredTable(
    "customer_spend",
    "id_cliente bigint, nombre string, ciudad string, num_compras bigint, "
    f"unidades_totales bigint, monto_total {MONEY_TYPE}",
    {"bucket": bucket_partition_expr("id_cliente")},
    combine=make_sum_combiner("id_cliente", "nombre", "ciudad"),
)
DAILY_REVENUE = StoredTable(
    "daily_revenue",
    f"ciudad string, fecha date, total_compras bigint, monto_total {MONEY_TYPE}, late_sales bigint",
    {"period": period_partition_expr("fecha")},
    combine=make_sum_combiner("ciudad", "fecha"),
)
SEEN_SALES = StoredTable(
    "seen_sales", "load_id bigint, row_no bigint", ordered_by="load_id"
)
WEEKLY_UNITS = StoredTable(
    "weekly_units",
    "week date, id_producto bigint, unidades_vendidas bigint, num_transacciones bigint",
    {"period": period_partition_expr("week")},
    combine=make_sum_combiner("week", "id_producto"),
)
TOP_PRODUCTS_BY_WINDOW = StoredTable(
    "top_products",
    "window_start date, place int, id_producto bigint, unidades_vendidas bigint, "
    "num_transacciones bigint",
)


def start_customer_spend(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch's purchases, units and exact spend to ``CUSTOMER_SPEND``."""

    def process_batch(store: Transaction, batch_df: DataFrame) -> None:
        spend = spend_by_customer(batch_df, products).join(customers, "id_cliente")
        store.append(CUSTOMER_SPEND, spend.select(*CUSTOMER_SPEND.columns))

    projected_df = sales.select("id_cliente", "id_producto", "cantidad")
    return write_stream_to_store(projected_df, store_dir, process_batch, interval)


def start_daily_revenue(
    incoming: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate valid sales by city into ``DAILY_REVENUE``; write the rest to ``REJECTED_SALES``.

    Redelivered rows are deduplicated within and across micro-batches. A sale sent more than a week
    after its date is included in the totals and also counted in ``late_sales``.
    """
    is_late = f"datediff(to_date(sent_at), fecha) > {LATE_AFTER_DAYS}"

    def process_batch(store: Transaction, batch_df: DataFrame) -> None:
        validated = materialize(
            validate_incoming(deduplicate_with_state(store, SEEN_SALES, batch_df))
        )
        totals = (
            with_amount_and_city(
                validated.where("status = 'accepted'"), customers, products
            )
            .groupBy("ciudad", "fecha")
            .agg(
                F.count("*").alias("total_compras"),
                total_amount().alias("monto_total"),
                F.expr(f"count_if({is_late}) AS late_sales"),
            )
        )
        run_in_parallel(
            store.spark,
            lambda: store.append(DAILY_REVENUE, totals),
            lambda: store.append(
                REJECTED_SALES, validated.where("status != 'accepted'")
            ),
        )

    return write_stream_to_store(incoming, store_dir, process_batch, interval)


def start_top_products(
    sales: DataFrame, products: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a ranking of best-selling products in four-week sliding windows starting on Mondays.

    Returns can lower a top product's rank, so units are stored for every product. Storing them per
    week takes a quarter as many rows as per window. Each micro-batch re-ranks only the windows it
    affects.
    """

    explode_windows = F.explode(
        F.array(*(F.date_sub("week", 7 * offset) for offset in range(WINDOW_WEEKS)))
    ).alias("window_start")
    explode_weeks = F.explode(
        F.array(
            *(F.date_add("window_start", 7 * offset) for offset in range(WINDOW_WEEKS))
        )
    ).alias("week")

    def process_batch(store: Transaction, batch_df: DataFrame) -> None:
        units = units_by_product(batch_df, F.trunc("fecha", "week").alias("week"))
        matched = lookup_join(
            units, products.select("id_producto"), "id_producto", skew_of=batch_df
        )
        weekly_units = materialize(matched)
        affected_windows = weekly_units.select(explode_windows).distinct()
        (weeks, partitions), _ = run_in_parallel(
            store.spark,
            lambda: store.locate(
                WEEKLY_UNITS, affected_windows.select("window_start", explode_weeks)
            ),
            lambda: store.append(WEEKLY_UNITS, weekly_units),
        )
        window_units = lookup_join(
            store.read(WEEKLY_UNITS, partitions), weeks, "week"
        ).drop("week")
        totals = make_sum_combiner("window_start", "id_producto")(window_units)
        ranking = top_per_group(
            totals, ["window_start"], order_by_units_desc(), TOP_PRODUCTS
        )
        store.rewrite(
            TOP_PRODUCTS_BY_WINDOW,
            lambda stored: stored.join(weeks, "window_start", "left_anti").unionByName(
                ranking
            ),
        )

    projected_df = filter_dated_sales(sales).select("id_producto", "fecha", "cantidad")
    return write_stream_to_store(projected_df, store_dir, process_batch, interval)
