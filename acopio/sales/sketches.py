"""Sketch-based sales aggregations that avoid shuffling most of the sales table."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.functions.calendar import month_label, month_start
from acopio.sales.star import filter_dated_sales, with_amount_and_city, with_city
from acopio.session import default_settings
from acopio.sources.outputs import write_table
from acopio.sources.scratch import materialize_with_metrics

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14
# By default, a task falls back to sort-based aggregation above 128 groups.
# 4096 sketches take 64 MB.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
# A quantile's rank error is at most 1/2000 of the city's sales count.
_QUANTILE_ACCURACY = 2000
# With this many counters per possible heavy hitter, at most 1/32 of them can reach the threshold.
_COUNTERS_PER_HEAVY_PAIR = 32


def write_buyer_sketches(
    sales: DataFrame, customers: DataFrame, output_dir: str
) -> DataFrame:
    """Write one HyperLogLog sketch of buyers per city and month to ``buyer_summaries``."""
    sketches = (
        with_city(filter_dated_sales(sales), customers)
        .groupBy("ciudad", month_start("fecha").alias("mes"))
        .agg(
            F.count("*").alias("transacciones"),
            F.hll_sketch_agg("id_cliente", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("mes", month_label("mes"))
    )
    with default_settings(sales.sparkSession, _SKETCH_AGGREGATION_SETTINGS):
        return write_table(sketches, output_dir, "buyer_summaries")


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct buyers per city by month, year and ``all``."""
    return (
        sketches.withColumn(
            "period", F.expr("explode(array(mes, left(mes, 4), 'all'))")
        )
        .groupBy("ciudad", "period")
        .agg(
            F.sum("transacciones").alias("transacciones"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def ticket_quantiles(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of sale amounts per city."""
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        with_amount_and_city(sales, customers, products)
        .where("cantidad IS NOT NULL AND price IS NOT NULL")
        .groupBy("ciudad")
        .agg(F.count("*").alias("priced_sales"), quantiles.alias("q"))
        .selectExpr(
            "ciudad", "priced_sales", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_heavy_hitter_pairs(
    sales: DataFrame, min_share: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Return the customer-product pairs that account for at least ``min_share`` of all sales.

    The first pass hashes the pairs into a fixed number of buckets. A heavy hitter can only be in a
    bucket that reaches the threshold, and at most 1 / ``min_share`` buckets do, so they can be
    broadcast. The second pass computes exact counts for just the pairs in those buckets, a few
    percent at most.
    """
    num_buckets = math.ceil(_COUNTERS_PER_HEAVY_PAIR / min_share)
    pairs = (
        sales.select("id_cliente", "id_producto")
        .dropna()
        .withColumn(
            "counter", F.expr(f"pmod(xxhash64(id_cliente, id_producto), {num_buckets})")
        )
    )
    bucket_counts, metrics = materialize_with_metrics(
        pairs.groupBy("counter").count(), sales=F.sum("count")
    )
    threshold = math.ceil(min_share * (metrics["sales"] or 0))
    heavy_buckets = bucket_counts.where(F.col("count") >= threshold).select("counter")
    return (
        pairs.join(F.broadcast(heavy_buckets), "counter")
        .groupBy("id_cliente", "id_producto")
        .agg(F.count("*").alias("sales_estimate"))
        .where(F.col("sales_estimate") >= threshold)
    )
