"""Registry of streaming jobs, wired to a landing directory and a directory of static tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from acopio.batch.layout import get_sheet_fields
from acopio.sources.latin1 import deterministic_splits
from acopio.sources.outputs import limit_listing_parallelism
from acopio.sources.tables import read_tables
from acopio.streaming import batch, catalog, sales
from acopio.streaming.feed import read_latin1_stream, read_table_stream

# Job name -> (start function, streaming source table or None for text files, static tables).
STREAMS = {
    "customer_spend": (sales.start_customer_spend, "ventas", ("clientes", "productos")),
    "daily_revenue": (
        sales.start_daily_revenue,
        "ventas_carga",
        ("clientes", "productos"),
    ),
    "top_products": (sales.start_top_products, "ventas", ("productos",)),
    "batch_ingest": (batch.start_batch_ingest, None, ("layout_rows",)),
    "merchant_totals": (batch.start_merchant_totals, "batch_lines", ()),
    "card_bursts": (batch.start_card_bursts, "batch_lines", ()),
    "catalog_refresh": (catalog.start_catalog_refresh, "search_pages", ()),
    "request_health": (catalog.start_request_health, "search_pages", ()),
}


def start_stream(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    data_dir: str,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job from ``STREAMS``.

    Without ``interval``, the query processes the available data and stops.
    """
    start_job, source_table, static_names = STREAMS[name]
    static_dfs = read_tables(spark, data_dir, *static_names)
    if source_table is None:
        text = read_latin1_stream(spark, landing_dir)
        with deterministic_splits(spark), limit_listing_parallelism(spark):
            return start_job(text, get_sheet_fields(*static_dfs), store_dir, interval)
    return start_job(
        read_table_stream(spark, landing_dir, source_table),
        *static_dfs,
        store_dir,
        interval,
    )
