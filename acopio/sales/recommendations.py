"""Product recommendations using collaborative filtering over clusters of similar customers.

Scoring every product for every customer would require a cross join. Instead, ALS reduces each
customer's purchase history to a latent factor vector, the vectors are clustered (the ``taste``
column holds the cluster id), and the products bought by each cluster's members are ranked. The
cost is linear in the number of distinct customer-product pairs.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.operators.joins import lookup_join
from acopio.operators.ordering import top_per_group, with_rank
from acopio.sales.customers import CUTOFF_DATE
from acopio.session import run_in_parallel
from acopio.sources.scratch import materialize, materialize_with_metrics

_PURCHASES_PER_ALS_BLOCK = 32_000_000
_PURCHASES_PER_CLUSTERING_TASK = 2_000_000
_MIN_ALS_BLOCKS = 4
_RANKS_PER_ROW = 10_000
_GLOBAL_CLUSTER_ID = -1

_PURCHASE_KEY = ["id_cliente", "id_producto"]


def recommend_products(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff_date: date = CUTOFF_DATE,
    count: int = 5,
    num_clusters: int = 48,
    num_factors: int = 16,
    seed: int = 7,
) -> DataFrame:
    """Recommend ``count`` unpurchased products per buyer, using sales before ``cutoff_date``.

    Products are ranked by buyer count within the customer's cluster, falling back to global
    popularity if the cluster has too few. Only customers who have bought nearly every product
    get fewer than ``count``.
    """
    purchases = (
        sales.where(f"fecha < DATE '{cutoff_date}'")
        .groupBy(*_PURCHASE_KEY)
        .agg(F.count("*").alias("times"))
    )
    for valid_ids in (customers.select("id_cliente"), products.select("id_producto")):
        purchases = lookup_join(purchases, valid_ids, valid_ids.columns, skew_of=sales)
    purchases, metrics = materialize_with_metrics(purchases, purchases=F.count("*"))
    if not metrics["purchases"]:
        return purchases.select("id_cliente", F.lit(1).alias("place"), "id_producto")

    def build_index(key: str, count_col: str, index_col: str) -> DataFrame:
        counts = purchases.groupBy(key).agg(F.count("*").alias(count_col))
        return materialize(with_rank(counts, [key], index_col))

    users, items = run_in_parallel(
        sales.sparkSession,
        lambda: build_index("id_cliente", "owned", "user"),
        lambda: build_index("id_producto", "buyers", "item"),
    )
    with_items = lookup_join(purchases, items, "id_producto")
    interactions = lookup_join(
        with_items, users.drop("owned"), "id_cliente", skew_of=purchases
    )
    user_factors = _factorize(
        interactions,
        users.count(),
        num_factors,
        _choose_num_blocks(metrics["purchases"]),
        seed,
    )
    num_partitions = max(
        _MIN_ALS_BLOCKS, metrics["purchases"] // _PURCHASES_PER_CLUSTERING_TASK
    )
    users = materialize(
        users.join(
            _cluster_customers(user_factors, num_clusters, num_partitions, seed), "user"
        )
    )

    candidates = _select_recommendations(
        users, _rank_products(purchases, users, items), count
    )
    # Give purchased products rank 0 so that filtering on the minimum rank excludes them.
    exclusions = purchases.select(*_PURCHASE_KEY, F.lit(0).alias("rank"))
    min_ranks = (
        candidates.unionByName(exclusions)
        .groupBy(*_PURCHASE_KEY)
        .agg(F.min("rank").alias("rank"))
    )
    recommendations = top_per_group(
        min_ranks.where("rank > 0"), ["id_cliente"], ["rank"], count
    )
    return recommendations.select("id_cliente", "place", "id_producto")


def _choose_num_blocks(num_purchases: int) -> int:
    """Return the fewest ALS blocks that memory allows, given that a task holds a whole block.

    Each iteration sends every factor vector to all blocks containing one of its purchases, so
    more blocks mean more shuffle data per purchase.
    """
    return max(_MIN_ALS_BLOCKS, math.ceil(num_purchases / _PURCHASES_PER_ALS_BLOCK))


def _factorize(
    interactions: DataFrame,
    num_users: int,
    num_factors: int,
    num_blocks: int,
    seed: int,
) -> DataFrame:
    """Fit implicit-feedback ALS, down-weighting popular products, and return the user factors."""
    ratings = interactions.selectExpr(
        "user", "item", f"log1p(times) * log1p({num_users} / buyers) AS rating"
    )
    als = ALS(rank=num_factors, maxIter=6, regParam=1.0, implicitPrefs=True, seed=seed)
    model = als.setNumBlocks(num_blocks).setFinalStorageLevel("NONE").fit(ratings)
    return model.userFactors.toDF("user", "features")


def _cluster_customers(
    user_factors: DataFrame, num_clusters: int, num_partitions: int, seed: int
) -> DataFrame:
    """Run k-means on L2-normalised user factors, so clusters do not depend on purchase volume."""
    norm_expr = (
        "sqrt(aggregate(features, 1e-300D, (sum, x) -> sum + double(x) * x)) AS length"
    )
    unit_vectors, metrics = materialize_with_metrics(
        user_factors.selectExpr("*", norm_expr).selectExpr(
            "user", "transform(features, x -> round(x / length, 3)) AS features"
        ),
        distinct=F.approx_count_distinct("features"),
    )
    # K-means fails with more centroids than distinct points, and a cluster needs several members.
    num_clusters = min(num_clusters, (metrics["distinct"] + 1) // 2)
    if num_clusters < 2:
        return unit_vectors.select("user", F.lit(0).alias("taste"))
    # Initial centroids are sampled by row position, so make the row order deterministic.
    sorted_vectors = unit_vectors.repartition(
        num_partitions, "user"
    ).sortWithinPartitions("user")
    points = sorted_vectors.withColumn("features", array_to_vector(F.col("features")))
    model = KMeans(k=num_clusters, maxIter=10, seed=seed, predictionCol="taste").fit(
        points
    )
    return model.transform(points).select("user", "taste")


def _rank_products(
    purchases: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Rank products by popularity per cluster, then globally, in one continuous ``rank`` column."""
    cluster_counts = (
        lookup_join(purchases, users.select("id_cliente", "taste"), "id_cliente")
        .groupBy("taste", "id_producto")
        .agg(F.count("*").alias("fans"))
    )
    popularity = (
        lookup_join(cluster_counts, items.drop("item"), "id_producto", skew_of=items)
        .select("taste", "id_producto", "buyers", "fans")
        .union(
            items.select(F.lit(_GLOBAL_CLUSTER_ID), "id_producto", "buyers", "buyers")
        )
    )
    order = [F.desc("taste"), F.desc("fans"), F.desc("buyers"), "id_producto"]
    return materialize(
        with_rank(popularity, order, "rank").select("taste", "rank", "id_producto")
    )


def _select_recommendations(
    users: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Select the top ``owned + count`` products in each customer's cluster as candidates.

    This leaves at least ``count`` once past purchases are excluded. If the cluster's ranking is
    too short, also select the top ``owned + count`` from the global ranking.
    """
    rank_bounds = rankings.groupBy("taste").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    rank_bounds = materialize(rank_bounds)
    global_bounds = rank_bounds.where(F.col("taste") == _GLOBAL_CLUSTER_ID).first()
    cluster_range = "struct(first, last)"
    global_range = (
        f"struct({global_bounds.first}L AS first, {global_bounds.last}L AS last)"
    )
    candidate_ranks = (
        lookup_join(
            users.withColumn("needed", F.col("owned") + count), rank_bounds, "taste"
        )
        .selectExpr(
            "id_cliente",
            "needed",
            f"inline(IF(last - first + 1 >= needed, array({cluster_range}), array({cluster_range}, {global_range})))",
        )
        .withColumn("last", F.expr("least(last, first + needed - 1)"))
        .withColumn(
            "first", F.expr(f"explode(sequence(first, last, {_RANKS_PER_ROW}))")
        )
        .selectExpr(
            "id_cliente",
            f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS rank",
        )
    )
    return lookup_join(candidate_ranks, rankings.drop("taste"), "rank")
