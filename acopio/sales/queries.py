"""Entry points that run the sales queries on a directory of Parquet tables with default parameters.

Queries that write output use a new scratch directory under ``spark.checkpoint.dir``. To keep the
output, call the underlying functions with your own directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acopio.sales import (
    baskets,
    customers,
    facts,
    loading,
    models,
    reports,
    sketches,
    trends,
)
from acopio.sales.master import merge_customers, person_spend
from acopio.sales.recommendations import recommend_products
from acopio.sales.star import STAR_TABLES
from acopio.sources.scratch import scratch_folder
from acopio.sources.tables import read_table, read_tables


def sales_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase count, units and spend per customer, highest spend first."""
    return reports.customer_spend(*read_tables(spark, data_dir, *STAR_TABLES))


def sales_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold."""
    return reports.top_products(*read_tables(spark, data_dir, "ventas", "productos"))


def sales_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and units per city and month."""
    return reports.city_month(*read_tables(spark, data_dir, "ventas", "clientes"))


def sales_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered customers with no purchases."""
    return reports.inactive_customers(
        *read_tables(spark, data_dir, "ventas", "clientes")
    )


def sales_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue and report their average ticket size."""
    return reports.city_ranking(*read_tables(spark, data_dir, *STAR_TABLES))


def sales_products_sold_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with exactly one sale."""
    return reports.products_sold_once(
        *read_tables(spark, data_dir, "ventas", "productos")
    )


def sales_top_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-product pair with the highest total spend."""
    return reports.top_pair(*read_tables(spark, data_dir, *STAR_TABLES))


def sales_top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold per city and month."""
    return reports.top_products_by_city(*read_tables(spark, data_dir, *STAR_TABLES))


def sales_city_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly series with growth, prior-year and year-to-date figures."""
    return trends.city_month_trend(*read_tables(spark, data_dir, "ventas", "clientes"))


def sales_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and buyer counts for every combination of city, year and age band."""
    return trends.revenue_cube(*read_tables(spark, data_dir, *STAR_TABLES))


def sales_product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes: the first 80% of revenue, the next 15% and the rest."""
    return trends.product_abc(*read_tables(spark, data_dir, "ventas", "productos"))


def sales_repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and days between purchases for each product."""
    return trends.repurchase_intervals(*read_tables(spark, data_dir, *STAR_TABLES))


def sales_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past buyers with no purchases since October 2025."""
    return customers.lapsed_customers(
        *read_tables(spark, data_dir, "ventas", "clientes")
    )


def sales_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and spend (RFM) scores for every buyer."""
    return customers.customer_scores(*read_tables(spark, data_dir, *STAR_TABLES))


def sales_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of buyers, grouped by first purchase month."""
    return customers.cohort_retention(
        *read_tables(spark, data_dir, "ventas", "clientes")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer registrations that belong to the same person."""
    return customers.identity_clusters(read_table(spark, data_dir, "clientes"))


def customer_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate registrations and their sales into master records and return their spend."""
    sales, customers_df, products = read_tables(spark, data_dir, *STAR_TABLES)
    output_dir = scratch_folder(spark, "master")
    merge_customers(customers_df, sales, output_dir)
    return person_spend(spark, output_dir, products)


def sales_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products frequently bought together."""
    return baskets.basket_pairs(read_table(spark, data_dir, "ventas"))


def sales_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product itemsets of any size that are frequently bought together."""
    return baskets.frequent_itemsets(read_table(spark, data_dir, "ventas"))


def sales_distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per city by month, by year and overall from stored sketches."""
    tables = read_tables(spark, data_dir, "ventas", "clientes")
    buyer_sketches = sketches.write_buyer_sketches(
        *tables, scratch_folder(spark, "buyers")
    )
    return sketches.estimate_distinct_buyers(buyer_sketches)


def sales_ticket_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate ticket size quantiles per city."""
    return sketches.ticket_quantiles(*read_tables(spark, data_dir, *STAR_TABLES))


def sales_heavy_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-product pairs that account for at least 0.05% of all sales."""
    return sketches.find_heavy_hitter_pairs(read_table(spark, data_dir, "ventas"))


def sales_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with unmatched foreign keys, missing or invalid values, or duplicate entries."""
    tables = read_tables(spark, data_dir, *STAR_TABLES)
    return facts.audit_integrity(*tables, scratch_folder(spark, "audit"))


def sales_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all sales with their city, product and amount, partitioned by month."""
    tables = read_tables(spark, data_dir, *STAR_TABLES)
    return facts.publish_fact_table(*tables, scratch_folder(spark, "facts"))


def sales_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending loads to the sales store and return the status of each incoming row."""
    sales, incoming = read_tables(spark, data_dir, "ventas", "ventas_carga")
    store_dir = scratch_folder(spark, "sales")
    loading.init_sales_store(sales, store_dir)
    loading.append_loads(incoming, store_dir)
    return loading.read_load_results(spark, store_dir)


def sales_city_month_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending loads into the stored city-month report and return the result."""
    sales, incoming, customers_df = read_tables(
        spark, data_dir, "ventas", "ventas_carga", "clientes"
    )
    store_dir = scratch_folder(spark, "city-month")
    loading.init_city_month_store(sales, customers_df, store_dir)
    return loading.merge_loads_into_city_month(incoming, customers_df, store_dir)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by purchasing behaviour."""
    return models.customer_segments(*read_tables(spark, data_dir, *STAR_TABLES))


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's repurchase probability for the last quarter of 2025."""
    return models.customer_return_model(
        *read_tables(spark, data_dir, "ventas", "clientes")
    )


def sales_city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily sales per city for the last four weeks of 2025."""
    return models.city_forecast(*read_tables(spark, data_dir, "ventas", "clientes"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each buyer has not yet purchased."""
    return recommend_products(*read_tables(spark, data_dir, *STAR_TABLES))
