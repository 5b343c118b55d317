"""Standard sales reports.

Sales are aggregated by id before names are joined, so names are never shuffled with the sales, and
partial aggregation reduces a skewed customer or product key to one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.functions.calendar import month_label, month_start
from acopio.functions.money import average_money
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import top_per_group
from acopio.operators.sizing import estimate_task_count
from acopio.sales.star import total_amount, with_amount, with_amount_and_city, with_city

TOP_PRODUCTS = 5
_HAS_PURCHASES = "num_compras > 0"


def order_by_units_desc() -> list:
    return [F.desc_nulls_last("unidades_vendidas"), F.asc("id_producto")]


def spend_by_customer(
    sales: DataFrame, products: DataFrame, all_buyers: bool = False
) -> DataFrame:
    """Return purchase count, units and exact spend per ``id_cliente`` for known products.

    With ``all_buyers``, customers who bought only unknown products appear with zero purchases.
    """
    if all_buyers:
        priced = with_amount(
            sales, products.withColumn("known", F.lit(True)), "known", how="left"
        )
    else:
        priced = with_amount(sales, products).withColumn("known", F.lit(True))
    return priced.groupBy("id_cliente").agg(
        F.count("known").alias("num_compras"),
        F.sum(F.when(F.col("known"), F.col("cantidad"))).alias("unidades_totales"),
        total_amount().alias("monto_total"),
    )


def units_by_product(sales: DataFrame, *group_cols) -> DataFrame:
    """Return units sold and transaction count, grouped by ``group_cols`` and ``id_producto``."""
    return sales.groupBy(*group_cols, "id_producto").agg(
        F.sum("cantidad").alias("unidades_vendidas"),
        F.count("*").alias("num_transacciones"),
    )


def customer_spend(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    spend: DataFrame | None = None,
) -> DataFrame:
    """Return purchase count, units and spend per customer, highest spend first.

    Customers with the same name and city remain separate rows, although ids are not returned. Pass
    a precomputed ``spend_by_customer`` result for these sales as ``spend`` to avoid scanning them.
    """
    totals = (
        spend_by_customer(sales, products)
        if spend is None
        else spend.where(_HAS_PURCHASES)
    )
    return (
        totals.join(customers, "id_cliente")
        .orderBy(F.desc_nulls_last("monto_total"), "id_cliente")
        .selectExpr(
            "nombre",
            "ciudad",
            "num_compras",
            "unidades_totales",
            "double(monto_total) AS monto_total",
        )
    )


def top_products(
    sales: DataFrame, products: DataFrame, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``count`` products by units sold, breaking ties by lowest id."""
    return (
        units_by_product(sales)
        .join(products, "id_producto")
        .orderBy(*order_by_units_desc())
        .limit(count)
        .select("nombre_producto", "unidades_vendidas", "num_transacciones")
    )


def products_sold_once(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return products that appear in exactly one sale."""
    return (
        units_by_product(sales)
        .where("num_transacciones = 1")
        .join(products, "id_producto")
        .select("nombre_producto", "unidades_vendidas", "num_transacciones")
    )


def activity_by_city_month(
    sales: DataFrame, customers: DataFrame, *extra_aggs
) -> DataFrame:
    """Return transaction count, units and any ``extra_aggs`` per city and month, unordered."""
    return (
        with_city(sales, customers)
        .groupBy("ciudad", month_start("fecha").alias("mes"))
        .agg(
            F.count("*").alias("transacciones"),
            F.sum("cantidad").alias("unidades"),
            *extra_aggs,
        )
        .withColumn("mes", month_label("mes"))
    )


def city_month(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales activity per city and month, including sales of unknown products."""
    return activity_by_city_month(sales, customers).orderBy("ciudad", "mes")


def inactive_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with no purchases."""
    buyers = sales.select("id_cliente").distinct()
    return customers.join(buyers, "id_cliente", "left_anti").select(
        "id_cliente", "nombre", "ciudad"
    )


def city_ranking(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    spend: DataFrame | None = None,
) -> DataFrame:
    """Rank cities by revenue and report their average ticket size. Ties share a rank.

    The average's denominator includes sales that cannot be priced. The unpartitioned ranking
    window processes only one row per city. Pass a precomputed ``spend_by_customer`` result for
    these sales as ``spend`` to avoid scanning them; the city lookup then runs once per buyer
    instead of once per sale.
    """
    if spend is None:
        purchase_count = F.count("*")
        revenue = total_amount()
    else:
        spend = spend.where(_HAS_PURCHASES)
        purchase_count = F.sum("num_compras")
        revenue = F.sum("monto_total")
    city_totals = (
        with_amount_and_city(sales, customers, products, priced=spend)
        .groupBy("ciudad")
        .agg(purchase_count.alias("total_compras"), revenue.alias("revenue"))
    )
    avg_ticket = average_money(F.col("revenue"), F.col("total_compras"))
    return (
        city_totals.withColumn(
            "ranking", F.rank().over(Window.orderBy(F.desc_nulls_last("revenue")))
        )
        .select(
            "ciudad",
            "total_compras",
            F.col("revenue").cast("double").alias("monto_total"),
            avg_ticket.cast("double").alias("ticket_promedio"),
            F.col("ranking").cast("int"),
        )
        .orderBy("ranking", "ciudad")
    )


def top_pair(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Return the customer-product pair with the highest total spend, breaking ties by lowest ids.

    Each pair has a single price, so its units are summed as integers and multiplied by it once.
    """
    units = sales.groupBy("id_cliente", "id_producto").agg(
        F.sum(F.col("cantidad").cast("decimal(19,0)")).alias("cantidad")
    )
    matched = lookup_join(
        with_amount(units, products),
        customers.select("id_cliente"),
        "id_cliente",
        skew_of=sales,
    )
    top = matched.orderBy(
        F.desc_nulls_last("amount"), "id_cliente", "id_producto"
    ).limit(1)
    with_customer = customers.join(F.broadcast(top), "id_cliente")
    return products.join(F.broadcast(with_customer), "id_producto").selectExpr(
        "id_cliente",
        "id_producto",
        "nombre",
        "nombre_producto",
        "double(amount) AS monto_total",
    )


def top_products_by_city(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    count: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return the top ``count`` products by units sold per city and month.

    The (city, month, product) key has high cardinality, so sales are repartitioned by it before
    aggregation. The partition count scales with the input, which keeps task size stable.
    """
    monthly = with_city(sales, customers).select(
        "ciudad", month_start("fecha").alias("mes"), "id_producto", "cantidad"
    )
    repartitioned = monthly.repartition(
        estimate_task_count(sales), "ciudad", "mes", "id_producto"
    )
    units = units_by_product(repartitioned, "ciudad", "mes")
    matched = lookup_join(
        units, products.select("id_producto"), "id_producto", skew_of=sales
    )
    top_sellers = top_per_group(
        matched, ["ciudad", "mes"], order_by_units_desc(), count
    )
    return top_sellers.join(products, "id_producto").select(
        "ciudad",
        month_label("mes").alias("mes"),
        "place",
        "id_producto",
        "nombre_producto",
        "unidades_vendidas",
        "num_transacciones",
    )
