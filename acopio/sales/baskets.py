"""Market basket analysis. A basket is the set of products one customer bought on one day.

An itemset cannot be more frequent than any of its items (the Apriori property), so baskets are
first pruned to candidate frequent products. At a support of ``s`` there are at most about
2 * (sales per basket) / ``s`` candidates, which also bounds the size of the largest basket:
a day of sales on the walk-in account.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.operators.joins import lookup_join
from acopio.session import get_parallelism, run_in_parallel
from acopio.sources.scratch import materialize, materialize_with_metrics

MIN_BASKETS = 2


class _FrequentBaskets(NamedTuple):
    """Frequent ``products`` with their counts, and ``baskets`` with multiple candidate products."""

    baskets: DataFrame
    products: DataFrame
    basket_count: int
    threshold: int


def _build_frequent_baskets(
    sales: DataFrame, min_support: Fraction
) -> _FrequentBaskets:
    """Build and count baskets in one shuffle of the sales, and find the frequent products.

    Products are prefiltered by their sales count, an upper bound on their basket count, against
    half of the support threshold derived from an approximate count of all baskets.
    """

    def get_threshold(num_baskets: int) -> int:
        return max(MIN_BASKETS, math.ceil(min_support * num_baskets))

    def build_baskets(min_sales: int) -> tuple[DataFrame, int]:
        candidates = sales_counts.where(F.col("count") >= min_sales).select(
            "id_producto", "count"
        )
        item = F.when(F.col("count").isNotNull(), F.col("id_producto"))
        pruned_baskets, metrics = materialize_with_metrics(
            lookup_join(line_items, candidates, "id_producto", "left")
            .groupBy("id_cliente", "fecha")
            .agg(F.sort_array(F.collect_set(item)).alias("items"))
            .select("items"),
            baskets=F.count("*"),
        )
        return pruned_baskets, metrics["baskets"]

    line_items = sales.select("id_cliente", "fecha", "id_producto").dropna()
    approx_count_expr = F.approx_count_distinct(F.xxhash64("id_cliente", "fecha"))
    sales_counts, (estimated_count,) = run_in_parallel(
        sales.sparkSession,
        lambda: materialize(line_items.groupBy("id_producto").count()),
        line_items.agg(approx_count_expr).first,
    )
    baskets, basket_count = build_baskets(get_threshold(estimated_count // 2))
    if basket_count < estimated_count // 2:
        baskets, basket_count = build_baskets(get_threshold(basket_count))
    items = baskets.select(F.explode("items").alias("id_producto"))
    frequent = (
        items.groupBy("id_producto")
        .count()
        .where(F.col("count") >= get_threshold(basket_count))
    )
    return _FrequentBaskets(
        baskets.where("size(items) > 1"),
        frequent,
        basket_count,
        get_threshold(basket_count),
    )


def basket_pairs(
    sales: DataFrame, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return product pairs that meet ``min_support``, with their confidence and lift.

    Pairs are generated from pruned baskets and partially aggregated within each task before
    the shuffle.
    """
    frequent = _build_frequent_baskets(sales, min_support)
    pairs = (
        frequent.baskets.selectExpr(
            "items", "posexplode(items) AS (position, product_a)"
        )
        .selectExpr(
            "product_a", "explode(slice(items, position + 2, size(items))) AS product_b"
        )
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= frequent.threshold)
    )
    return (
        pairs.join(frequent.products.toDF("product_a", "baskets_a"), "product_a")
        .join(frequent.products.toDF("product_b", "baskets_b"), "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            "baskets / baskets_a AS confidence",
            f"baskets * {frequent.basket_count}D / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def frequent_itemsets(
    sales: DataFrame, min_support: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Mine itemsets of any size that meet ``min_support``, using FP-growth."""
    frequent = _build_frequent_baskets(sales, min_support)
    baskets, metrics = materialize_with_metrics(frequent.baskets, baskets=F.count("*"))
    # FP-growth uses ceil(minSupport * baskets); subtracting 0.5 makes that exactly the threshold.
    adjusted_support = min(1.0, (frequent.threshold - 0.5) / max(metrics["baskets"], 1))
    fp_growth = FPGrowth(
        minSupport=adjusted_support, numPartitions=get_parallelism(sales.sparkSession)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    multi_item_sets = itemsets.where(
        f"size(items) > 1 AND freq >= {frequent.threshold}"
    )
    singletons = frequent.products.selectExpr(
        "array(id_producto) AS items", "count AS freq"
    )
    return singletons.unionByName(multi_item_sets).selectExpr(
        "array_join(CAST(sort_array(items) AS array<string>), ',') AS products",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {max(frequent.basket_count, 1)}D AS support",
    )
