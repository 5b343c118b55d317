"""Join the sales fact table to the product and customer dimensions.

Referential integrity is not enforced, so a sale's customer or product key may be unmatched or null.
An inner join drops such sales. Both joins handle skew, because the walk-in account and a few staple
products make up a large share of all sales.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acopio.functions.money import MONEY_TYPE, to_money
from acopio.operators.joins import lookup_join

STAR_TABLES = ("ventas", "clientes", "productos")


def with_amount(
    sales: DataFrame, products: DataFrame, *product_columns: str, how: str = "inner"
) -> DataFrame:
    """Add ``price``, the list price at cent precision, and ``amount``, the sale's exact value.

    The amount is also added in cents for ``total_amount``: as the integer ``small_cents`` when it
    is guaranteed to fit in a bigint, and otherwise as the string ``large_cents``.
    """
    prices = products.select(
        "id_producto", to_money(F.col("precio")).alias("price"), *product_columns
    ).withColumn(
        "price_cents", F.expr(f"IF(abs(price) < {10**9}, bigint(price * 100), NULL)")
    )
    small_cents_sql = (
        f"IF(cantidad BETWEEN {-10**7} AND {10**7}, cantidad * price_cents, NULL)"
    )
    large_cents_sql = (
        "IF(small_cents IS NULL, replace(string(cantidad * price), '.'), NULL)"
    )
    return (
        lookup_join(sales, prices, "id_producto", how)
        .withColumn("small_cents", F.expr(small_cents_sql))
        .withColumns(
            {
                "large_cents": F.expr(large_cents_sql),
                "amount": F.expr("cantidad * price"),
            }
        )
    )


def total_amount() -> Column:
    """Return the exact sum of ``amount`` over ``with_amount`` rows, or null if none has an amount.

    Summing high-precision decimals costs five times as much as the rest of a report. The cents are
    instead summed as integers in six-digit chunks, which cannot overflow for up to nine trillion
    sales. Only the totals are converted to decimals.
    """
    terms = []
    for exponent in range(0, 38, 6):
        chunk_sql = (
            f"abs(try_cast(substring(large_cents, {-exponent - 6}, 6) AS bigint))"
        )
        chunk_sql = f"{chunk_sql} * IF(startswith(large_cents, '-'), -1, 1)"
        if exponent < 18:
            chunk_sql = (
                f"coalesce(small_cents DIV {10**exponent} % {10**6}, {chunk_sql})"
            )
        sum_sql = f"coalesce(sum({chunk_sql}), 0)" if exponent else f"sum({chunk_sql})"
        terms.append(f"{sum_sql} * {Decimal(10) ** (exponent - 2):f}BD")
    return F.expr(" + ".join(terms)).cast(MONEY_TYPE)


def with_city(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``ciudad``, dropping sales with no matching customer."""
    return lookup_join(sales, customers.select("id_cliente", "ciudad"), "id_cliente")


def with_amount_and_city(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    priced: DataFrame | None = None,
) -> DataFrame:
    """Add ``amount`` and ``ciudad``, keeping only sales that match both a customer and a product.

    If the amounts are already materialized, per sale or per customer, pass that table as
    ``priced``. The city is then joined to its rows, and ``sales`` is not scanned again.
    """
    cities = customers.select("id_cliente", "ciudad")
    amounts = with_amount(sales, products) if priced is None else priced
    return lookup_join(
        amounts, cities, "id_cliente", skew_of=sales if priced is None else priced
    )


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    return sales.where("fecha IS NOT NULL")
