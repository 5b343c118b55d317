"""Customer analytics: churn, RFM scoring, cohort retention and entity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.functions.calendar import month_label, month_start
from acopio.functions.money import MONEY_TYPE
from acopio.functions.text import fold_spelling
from acopio.operators.graph import connected_components
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import with_running_total
from acopio.operators.sizing import repartition_if_small
from acopio.sales.star import filter_dated_sales, total_amount, with_amount
from acopio.sources.scratch import materialize, materialize_with_metrics

CUTOFF_DATE = date(2025, 10, 1)

# Numeric SQL expression ranked for each RFM score.
_RFM_EXPRESSIONS = {
    "recency": "unix_date(last_purchase)",
    "frequency": "num_compras",
    "spend": "monto_total",
}
# Blocking key at split position `cut`: even values split between characters, odd values drop one.
_BLOCKING_KEY_EXPRESSIONS = (
    "edad",
    "city",
    "left(name, cut DIV 2)",
    "substring(name, (cut + 1) DIV 2 + 1)",
)


def lapsed_customers(
    sales: DataFrame, customers: DataFrame, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return customers whose last purchase was before the ``cutoff`` date."""
    return (
        filter_dated_sales(sales)
        .groupBy("id_cliente")
        .agg(F.max("fecha").alias("last_purchase"), F.count("*").alias("num_compras"))
        .where(F.col("last_purchase") < F.lit(cutoff.isoformat()).cast("date"))
        .join(customers, "id_cliente")
        .select("id_cliente", "nombre", "ciudad", "last_purchase", "num_compras")
    )


def purchase_summary(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each known customer's last purchase date, purchase count and exact total spend.

    Only dated sales of known products are included.
    """
    return (
        with_amount(filter_dated_sales(sales), products)
        .groupBy("id_cliente")
        .agg(
            F.max("fecha").alias("last_purchase"),
            F.count("*").alias("num_compras"),
            F.coalesce(total_amount(), F.lit(0)).alias("monto_total"),
        )
        .join(customers, "id_cliente", "left_semi")
    )


def customer_scores(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend (RFM), and rank them by spend.

    A score is the buyer's quintile, based on the number of buyers with a strictly smaller value.
    Buyers are first counted per value, since most of them share a few dates and frequencies.
    Running totals for all three histograms are then computed in one distributed sort.
    """
    buyers, metrics = materialize_with_metrics(
        purchase_summary(sales, customers, products), buyers=F.count("*")
    )
    buyer_count = metrics["buyers"]
    value_exprs = [
        f"CAST({expr} AS {MONEY_TYPE})" for expr in _RFM_EXPRESSIONS.values()
    ]
    histograms = (
        buyers.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (measure, value)"
        )
        .groupBy("measure", "value")
        .agg(F.count("*").alias("tied"))
    )
    cumulative = materialize(
        with_running_total(histograms, ["measure", "value"], "tied", "so_far")
    )

    scored = rfm_values = buyers.withColumns(
        dict(zip(_RFM_EXPRESSIONS, map(F.expr, value_exprs)))
    )
    for measure_index, name in enumerate(_RFM_EXPRESSIONS):
        running_count = f"(so_far - {measure_index * buyer_count}L)"
        score_lookup = cumulative.where(f"measure = {measure_index}").selectExpr(
            f"value AS {name}",
            f"int(1 + 5 * ({running_count} - tied) DIV {max(buyer_count, 1)}L) AS {name}_score",
            f"1 + {buyer_count}L - {running_count} AS {name}_rank",
        )
        scored = lookup_join(scored, score_lookup, name, skew_of=rfm_values)
    return scored.selectExpr(
        "id_cliente",
        "last_purchase",
        "num_compras",
        "double(monto_total) AS monto_total",
        *(f"{name}_score" for name in _RFM_EXPRESSIONS),
        "spend_rank",
    )


def cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    In both windows, each partition holds at most one row per month.
    """
    active_months = (
        filter_dated_sales(sales)
        .select("id_cliente", month_start("fecha").alias("month"))
        .distinct()
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("id_cliente"))
        )
        .join(customers.select("id_cliente"), "id_cliente")
    )
    return (
        active_months.groupBy("first_month", "month")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("first_month"))
        )
        .select(
            month_label("first_month").alias("cohort"),
            F.months_between("month", "first_month").cast("int").alias("months_after"),
            "buyers",
            "cohort_size",
            F.expr("buyers / cohort_size AS retention"),
        )
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster duplicate customer records, using each cluster's minimum ID as its ``person_id``.

    Two records match if they have the same age and city and their names are within edit distance 1,
    ignoring accents, case and spacing. Clusters are the connected components of the match graph.
    """
    normalized = materialize(
        repartition_if_small(customers).select(
            "id_cliente",
            "edad",
            fold_spelling("ciudad").alias("city"),
            fold_spelling("nombre").alias("name"),
        )
    ).where("edad IS NOT NULL AND city != '' AND name != ''")
    match_keys = ["edad", "city", "name"]
    name_variants = materialize(
        normalized.groupBy(*match_keys).agg(
            F.min("id_cliente").alias("first_id"), F.count("*").alias("copies")
        )
    )
    exact_edges = lookup_join(
        normalized, name_variants.where("copies > 1"), match_keys
    ).selectExpr("first_id AS a", "id_cliente AS b")
    clusters = connected_components(
        exact_edges.unionByName(_build_one_edit_edges(name_variants))
    )
    return customers.join(
        clusters, F.col("id_cliente") == F.col("node"), "left"
    ).selectExpr(
        "id_cliente",
        "coalesce(component, id_cliente) AS person_id",
        "coalesce(size, 1L) AS registrations",
    )


def _build_one_edit_edges(name_variants: DataFrame) -> DataFrame:
    """Build edges connecting name variants at edit distance 1, without pairwise comparison.

    Each name is split into a prefix and suffix around each character and at each gap. Names that
    share both differ only at that position, so all names in a block match, and one edge from each
    to the minimum ID is enough. A block holds at most one name per character of the alphabet.

    The many blocking keys are shuffled as hashes. Strings are compared only for the few keys with
    duplicate hashes.
    """
    candidates = (
        _hash_blocking_keys(name_variants)
        .withColumn("alike", F.count("*").over(Window.partitionBy("hash")))
        .where("alike > 1")
        .join(name_variants, "first_id")
    )
    min_id = F.min("first_id").over(
        Window.partitionBy("hash", *map(F.expr, _BLOCKING_KEY_EXPRESSIONS))
    )
    return candidates.select(min_id.alias("a"), F.col("first_id").alias("b")).where(
        "a != b"
    )


def _hash_blocking_keys(name_variants: DataFrame) -> DataFrame:
    name_splits = repartition_if_small(name_variants).selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS cut"
    )
    return name_splits.select(
        "first_id",
        "cut",
        F.xxhash64(*map(F.expr, _BLOCKING_KEY_EXPRESSIONS)).alias("hash"),
    )
