"""Sales models: customer segmentation, repeat purchase prediction and daily demand forecasting."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acopio.operators.joins import lookup_join
from acopio.sales.customers import CUTOFF_DATE, purchase_summary
from acopio.sales.star import filter_dated_sales, with_city
from acopio.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

FORECAST_START = date(2025, 12, 4)

_LOOKBACK_DAYS = (30, 90, 180, 365)
_MOST_ITERATIONS = 100
_FOLDS = 5
# Smoothing prior: a pseudo-count of customers at the global return rate, added to every city.
_CITY_PRIOR = 30
_LEVEL_HALF_LIFE_DAYS = 21
# Pseudo-count of sales added to every weekday, so that a short history cannot give a zero factor.
_WEEKDAY_PRIOR = 5


def customer_segments(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    num_segments: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Segment buyers with k-means on recency, frequency and spend (RFM); segment 1 spends most.

    Each feature is log-transformed and standardised. Buyers with identical features are fitted as
    one weighted point, so duplicates cannot be picked as multiple initial centroids.
    """
    summary, summary_metrics = materialize_with_metrics(
        purchase_summary(sales, customers, products),
        day=F.max(F.unix_date("last_purchase")),
    )
    log_exprs = [
        f"log1p({summary_metrics['day'] or 0} - unix_date(last_purchase))",
        "log1p(num_compras)",
        "log1p(greatest(double(monto_total), 0D))",
    ]
    moments = summary.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    standardised = [
        (F.expr(x) - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_exprs, moments)
    ]
    buyers = summary.select("id_cliente", F.array(*standardised).alias("point"))
    points, point_metrics = materialize_with_metrics(
        buyers.groupBy("point").count(), points=F.count("*")
    )
    if point_metrics["points"] < 2:
        return buyers.select("id_cliente", F.lit(1).alias("segment"))

    features = array_to_vector(F.col("point"))
    num_segments = min(num_segments, point_metrics["points"])
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=_MOST_ITERATIONS, tol=5e-3, weightCol="count"
    )
    model = kmeans.fit(points.withColumn("features", features))
    _warn_if_not_converged("the segments", model.summary.numIter)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(buyers.withColumn("features", features)).select(
        "id_cliente", segment.alias("segment")
    )


def customer_return_model(
    sales: DataFrame,
    customers: DataFrame,
    cutoff_date: date = CUTOFF_DATE,
    horizon_days: int = 92,
) -> DataFrame:
    """Predict each past buyer's repurchase probability within ``horizon_days`` of ``cutoff_date``.

    Fits a logistic regression on age, the city's return rate, and recency, frequency and tenure
    before the cutoff. Every past buyer is scored; those whose id is a multiple of 5 are marked
    ``held_out`` and excluded from training, so that they can be used for evaluation.
    """
    days_ago = F.expr(f"datediff(DATE '{cutoff_date}', fecha)")
    history = (
        filter_dated_sales(sales)
        .select("id_cliente", days_ago.alias("ago"))
        .distinct()
        .groupBy("id_cliente")
        .agg(
            F.expr("count_if(ago > 0) AS visits"),
            F.expr("min(IF(ago > 0, ago, NULL)) AS silence"),
            F.expr("max(ago) AS tenure"),
            *(
                F.expr(f"count_if(ago BETWEEN 1 AND {n}) AS visits_{n}")
                for n in _LOOKBACK_DAYS
            ),
            F.expr(f"bool_or(ago BETWEEN {1 - horizon_days} AND 0) AS returned"),
        )
        .where("visits > 0")
    )
    feature_exprs = [
        "log(visits)",
        "log(silence)",
        "log(tenure)",
        "silence / tenure",
        # Expected number of visits since the last one, at the customer's historical visit rate.
        "log1p(silence * visits / (tenure - silence + 30))",
        *(f"log1p(visits_{n})" for n in _LOOKBACK_DAYS),
        "IF(edad BETWEEN 0 AND 119, (edad - 40) / 20, 0D)",
    ]
    examples, train_metrics = materialize_with_metrics(
        history.join(customers, "id_cliente").selectExpr(
            "id_cliente",
            "id_cliente % 5 = 0 AS held_out",
            "returned",
            "struct(ciudad) AS city",
            f"array({', '.join(feature_exprs)}) AS signals",
        ),
        rate=F.expr("avg(IF(held_out, NULL, double(returned)))"),
    )
    if train_metrics["rate"] in (None, 0.0, 1.0):
        probability = F.lit(
            0.5 if train_metrics["rate"] is None else train_metrics["rate"]
        )
    else:
        examples = _with_city_target_encoding(examples, train_metrics["rate"])
        train_df = examples.where("NOT held_out").select(
            array_to_vector(F.col("signals")).alias("features"),
            F.expr("double(returned) AS label"),
        )
        model = LogisticRegression(
            regParam=1e-3, maxIter=_MOST_ITERATIONS, tol=1e-4
        ).fit(train_df)
        _warn_if_not_converged("the return model", model.summary.totalIterations)
        terms = (
            f"{weight}D * signals[{n}]" for n, weight in enumerate(model.coefficients)
        )
        probability = F.expr(
            f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"
        )
    return examples.select(
        "id_cliente", "held_out", "returned", probability.alias("probability")
    )


def _with_city_target_encoding(examples: DataFrame, global_rate: float) -> DataFrame:
    """Append the city's smoothed return rate minus the global rate to ``signals``.

    Rates are computed out of fold to prevent target leakage: each customer's value uses only
    training customers from other folds. The holdout set is its own fold and contributes nothing.
    """
    examples = examples.withColumn("fold", F.pmod("id_cliente", F.lit(_FOLDS)))
    counts = examples.groupBy("city", "fold").agg(
        F.expr("count_if(NOT held_out) AS asked"),
        F.expr("count_if(returned AND NOT held_out) AS came"),
    )
    total, positives = (
        f"(sum({name}) OVER (PARTITION BY city) - {name})" for name in ("asked", "came")
    )
    lift = (
        f"({positives} - {global_rate}D * {total}) / ({total} + {_CITY_PRIOR}) AS lift"
    )
    encodings = materialize(counts.selectExpr("city", "fold", lift))
    return lookup_join(examples, encodings, ["city", "fold"]).withColumn(
        "signals", F.array_append("signals", F.col("lift"))
    )


def _warn_if_not_converged(model_name: str, iterations: int) -> None:
    if iterations >= _MOST_ITERATIONS:
        log.warning(
            "%s stopped after %d iterations without converging", model_name, iterations
        )


def city_forecast(
    sales: DataFrame,
    customers: DataFrame,
    start: date = FORECAST_START,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily sales counts per city for ``horizon_days`` from ``start``.

    The forecast is the city's level times a weekday factor, both estimated from sales before
    ``start``. The level is an exponentially weighted mean. The factors are pooled over all cities,
    since most have too few sales to estimate their own.
    """
    first_day = F.lit(start.isoformat()).cast("date")
    daily, weekday_totals = materialize_with_metrics(
        with_city(filter_dated_sales(sales), customers)
        .groupBy("ciudad", "fecha")
        .agg(F.count("*").alias("sales"))
        .withColumn("ago", F.datediff(first_day, "fecha")),
        **{
            f"day_{day}": F.expr(
                f"sum(IF(ago > 0 AND weekday(fecha) = {day}, sales, 0))"
            )
            for day in range(7)
        },
    )
    factors = [
        float((weekday_totals[f"day_{day}"] or 0) + _WEEKDAY_PRIOR) for day in range(7)
    ]
    decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_DAYS)

    levels = (
        daily.where("ago > 0")
        .groupBy("ciudad")
        .agg(
            F.expr(f"sum(sales * pow({decay}D, ago)) AS weighted"),
            F.max("ago").alias("known"),
        )
        .select(
            "ciudad",
            (F.col("weighted") / _exposure(start, factors, decay)).alias("level"),
        )
    )
    forecast_dates = F.explode(
        F.sequence(first_day, F.date_add(first_day, horizon_days - 1))
    )
    forecasts = levels.withColumn("fecha", forecast_dates).select(
        "ciudad",
        "fecha",
        (F.col("level") * F.get(F.lit(factors), F.weekday("fecha"))).alias("forecast"),
    )
    return (
        forecasts.unionByName(daily.where("ago <= 0"), allowMissingColumns=True)
        .groupBy("ciudad", "fecha")
        .agg(
            F.expr("coalesce(sum(sales), 0) AS actual"),
            F.max("forecast").alias("forecast"),
        )
        .where("forecast IS NOT NULL")
    )


def _exposure(start: date, factors: list[float], decay: float) -> Column:
    """Sum decayed weekday factors over a city's ``known`` days of history (at least four weeks)."""
    last_week = sum(
        factors[(start - timedelta(lag)).weekday()] * decay**lag for lag in range(1, 8)
    )
    weeks = F.greatest(F.ceil(F.col("known") / 7), F.lit(4))
    return last_week * (1 - F.pow(F.lit(decay**7), weeks)) / (1 - decay**7)
