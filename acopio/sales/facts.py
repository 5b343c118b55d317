"""Build the sales fact table and run data integrity checks on sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.functions.calendar import month_label
from acopio.operators.joins import lookup_join
from acopio.sales.star import with_amount
from acopio.sources.outputs import NULL_PARTITION_VALUE, replacing, write_table
from acopio.sources.scratch import materialize

FACT_TABLE = "sales_facts"

INTEGRITY_CHECKS = {
    "null_customer": "id_cliente IS NULL",
    "unknown_customer": "id_cliente IS NOT NULL AND customer_known IS NULL",
    "null_product": "id_producto IS NULL",
    "unknown_product": "id_producto IS NOT NULL AND product_known IS NULL",
    "unpriced_product": "product_known AND price IS NULL",
    "null_date": "fecha IS NULL",
    "null_quantity": "cantidad IS NULL",
    "nonpositive_quantity": "cantidad <= 0",
    "repeated_entry": "id_venta > first_entry",
}


def _left_join_dimensions(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join sales to customers and products, adding a match flag for each dimension."""
    products = products.withColumn("product_known", F.lit(True))
    extra_cols = [
        column for column in products.columns if column not in ("id_producto", "precio")
    ]
    priced = with_amount(sales, products, *extra_cols, how="left")
    customers = customers.withColumn("customer_known", F.lit(True))
    return lookup_join(priced, customers, "id_cliente", "left", skew_of=sales)


def build_sales_facts(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one fact row per sale; ``complete`` is true if both dimensions matched."""
    cities = customers.select("id_cliente", "ciudad")
    return _left_join_dimensions(sales, cities, products).select(
        "id_venta",
        "id_cliente",
        "id_producto",
        "fecha",
        month_label("fecha").alias("mes"),
        "cantidad",
        "ciudad",
        "nombre_producto",
        F.col("amount").cast("double").alias("monto"),
        F.expr("coalesce(customer_known AND product_known, false) AS complete"),
    )


def publish_fact_table(
    sales: DataFrame, customers: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ``sales_facts`` table, partitioned by month, and read it back."""
    facts = build_sales_facts(sales, customers, products)
    return write_table(facts, output_dir, FACT_TABLE, ["mes"]).select(*facts.columns)


def rebuild_fact_month(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    month: str | None,
) -> None:
    """Overwrite only the partition for ``month`` (``yyyy-MM``, or None for undated sales)."""
    if month is None:
        partition_value = NULL_PARTITION_VALUE
        month_sales = sales.where("fecha IS NULL")
    else:
        first_day = datetime.strptime(month, "%Y-%m").date().isoformat()
        partition_value = first_day[:7]
        month_sales = sales.where(
            f"fecha BETWEEN DATE '{first_day}' AND last_day(DATE '{first_day}')"
        )
    with replacing(
        sales.sparkSession, f"{output_dir}/{FACT_TABLE}", f"mes={partition_value}"
    ) as staging_dir:
        build_sales_facts(month_sales, customers, products).drop("mes").write.parquet(
            staging_dir
        )


def faulty_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales that fail any of ``INTEGRITY_CHECKS``, listing the failures in ``problems``."""
    # Join on a struct so that duplicates match even when some key columns are null.
    dedup_cols = ["id_cliente", "id_producto", "fecha", "cantidad"]
    duplicates = materialize(
        sales.groupBy(*dedup_cols)
        .agg(F.min("id_venta").alias("first_entry"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.struct(*dedup_cols).alias("entry"), "first_entry")
    )
    keyed = sales.withColumn("entry", F.struct(*dedup_cols))
    enriched = _left_join_dimensions(
        keyed, customers.select("id_cliente"), products.select("id_producto", "precio")
    )
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in INTEGRITY_CHECKS.items()
    )
    return (
        lookup_join(enriched, duplicates, "entry", "left", skew_of=keyed)
        .where(" OR ".join(f"({condition})" for condition in INTEGRITY_CHECKS.values()))
        .selectExpr(*sales.columns, f"array_compact(array({checks_sql})) AS problems")
    )


def audit_integrity(
    sales: DataFrame, customers: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Write invalid sales to the ``faulty_sales`` table and return failure counts per check."""
    invalid = write_table(
        faulty_sales(sales, customers, products), output_dir, "faulty_sales"
    )
    counts_sql = ", ".join(
        f"struct('{name}' AS problem, "
        f"count_if(array_contains(problems, '{name}')) AS sale_count, "
        f"min(IF(array_contains(problems, '{name}'), id_venta, NULL)) AS first_id_venta)"
        for name in INTEGRITY_CHECKS
    )
    return (
        invalid.agg(F.expr(f"array({counts_sql}) AS tallies"))
        .select(F.inline("tallies"))
        .withColumn("share", F.try_divide("sale_count", F.lit(sales.count())))
    )
