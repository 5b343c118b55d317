"""Test approximate queries against exact results and evaluate models on holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from acopio.batch.queries import batch_field_cardinality_approx
from acopio.catalog.models import predict_genres, predict_popularity
from acopio.catalog.tracks import extract_track_listings
from acopio.plain_sql import load_plain_sql, prepend_dependency_ctes
from acopio.sales import models, queries
from acopio.sales.recommendations import _choose_num_blocks, recommend_products
from acopio.sources.scratch import materialize
from acopio.sources.tables import local_table, read_table, read_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, make_table

both_datasets = pytest.mark.parametrize("tables", ["sample", "awkward"])


def run_exact_query(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, prepend_dependency_ctes(statement))[1]


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def assert_close_counts(estimated, exact, max_relative_error: float) -> None:
    """Assert that counts in the last column are within tolerance and all other columns match."""
    estimated, exact = collect_sorted_rows(estimated), collect_sorted_rows(exact)
    assert exact and [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    errors = [(abs(a[-1] - b[-1]), b[-1]) for a, b in zip(estimated, exact)]
    assert all(error <= max(3, max_relative_error * count) for error, count in errors)
    assert np.mean([error <= max(2, 0.05 * count) for error, count in errors]) >= 0.99


@both_datasets
def test_approx_distinct_buyers_within_tolerance(spark, data_dirs, tables):
    statement = """
        SELECT ciudad, period, count(*), count(DISTINCT id_cliente)
        FROM (SELECT *, unnest([strftime(fecha, '%Y-%m'), strftime(fecha, '%Y'), 'all']) AS period
              FROM ventas JOIN clientes USING (id_cliente) WHERE fecha IS NOT NULL)
        GROUP BY ALL"""
    estimated = queries.sales_distinct_buyers_approx(spark, data_dirs[tables])
    assert_close_counts(estimated, run_exact_query(data_dirs[tables], statement), 0.1)


@both_datasets
def test_approx_field_cardinality_within_tolerance(spark, data_dirs, tables):
    statement = """-- uses: record_values
        SELECT strftime(received_at, '%Y-%m'), name, count(value), count(DISTINCT value)
        FROM record_values JOIN batch_files USING (file_id) GROUP BY ALL"""
    estimated = batch_field_cardinality_approx(spark, data_dirs[tables])
    assert_close_counts(estimated, run_exact_query(data_dirs[tables], statement), 0.15)


@both_datasets
def test_ticket_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dirs, tables
):
    statement = """-- uses: priced_sales
        SELECT ciudad, list(amount ORDER BY amount)
        FROM priced_sales JOIN clientes USING (id_cliente) WHERE amount IS NOT NULL GROUP BY ALL"""
    amounts = {
        city: list(map(float, values))
        for city, values in run_exact_query(data_dirs[tables], statement)
    }
    rows = queries.sales_ticket_quantiles_approx(spark, data_dirs[tables]).collect()
    assert {row.ciudad: row.priced_sales for row in rows} == {
        c: len(a) for c, a in amounts.items()
    }
    for city, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts[city], value) + 1
            max_rank = bisect_right(amounts[city], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_customer_segments_are_compact_and_converged(spark, data_dirs):
    columns, rows = run_sql(
        data_dirs["sample"], load_plain_sql("sales_customer_scores")
    )
    buyers = pd.DataFrame(sorted(rows), columns=columns)
    assignments = to_pandas(queries.customer_segments(spark, data_dirs["sample"]))
    assert assignments.id_cliente.equals(buyers.id_cliente)

    recency_days = [
        (buyers.last_purchase.max() - day).days for day in buyers.last_purchase
    ]
    features = np.log1p(
        np.column_stack([recency_days, buyers.num_compras, buyers.monto_total.clip(0)])
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.stack(
        [features[assignments.segment == segment].mean(0) for segment in range(1, 6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(distances.argmin(1) == assignments.segment - 1) >= 0.97
    assert (
        distances[np.arange(len(features)), assignments.segment - 1].sum()
        <= 0.35 * (features**2).sum()
    )


@pytest.mark.parametrize("kinds", [5, 3])
def test_each_buyer_profile_gets_its_own_segment_despite_skew(spark, kinds):
    units = [1] * 200 + [10**power for power in range(1, kinds)]
    assignments = models.customer_segments(
        make_table(
            spark,
            "ventas",
            [(n, n, 1, date(2025, 1, 1), u) for n, u in enumerate(units)],
        ),
        make_table(spark, "clientes", [(n, "N", 1, "C") for n in range(len(units))]),
        make_table(spark, "productos", [(1, "P", 1.0)]),
    )
    assert [segment for _, segment in collect_sorted_rows(assignments)] == [
        kinds
    ] * 199 + [*range(kinds, 0, -1)]


def test_return_model_beats_base_rate_without_holdout_leakage(spark, data_dirs):
    sales, customers = read_tables(spark, data_dirs["sample"], "ventas", "clientes")
    scored = to_pandas(models.customer_return_model(sales, customers))
    holdout = scored[scored.held_out]
    base_rate = scored.returned[~scored.held_out].mean()
    positive_scores, negative_scores = (
        holdout.probability[holdout.returned == label].values for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.8
    squared_errors = (holdout.probability - holdout.returned) ** 2
    assert squared_errors.mean() <= 0.8 * ((base_rate - holdout.returned) ** 2).mean()

    masked_sales = sales.where("id_cliente % 5 != 0 OR fecha < DATE '2025-10-01'")
    masked_scored = to_pandas(models.customer_return_model(masked_sales, customers))
    assert np.allclose(masked_scored.probability, scored.probability)


def test_return_model_learns_from_city_alone(spark, monkeypatch, caplog):
    cities = ["Cali", "Pasto", None]
    customers = make_table(
        spark, "clientes", [(n, "N", 30, cities[n % 3]) for n in range(1260)]
    )
    returning_ids = [n for n in range(1260) if n // 3 % 7 < (6, 1, 4)[n % 3]]
    visits = [(n, date(2025, 9, 1)) for n in range(1260)]
    visits += [(n, date(2025, 11, 1)) for n in returning_ids]
    sales = make_table(
        spark, "ventas", [(k, n, 1, day, 1) for k, (n, day) in enumerate(visits)]
    )
    scored = to_pandas(models.customer_return_model(sales, customers))
    holdout = scored[scored.held_out]
    probability_by_city = holdout.probability.groupby(holdout.id_cliente % 3).mean()
    assert (
        np.allclose(probability_by_city, [6 / 7, 1 / 7, 4 / 7], atol=0.05)
        and not caplog.text
    )

    monkeypatch.setattr(models, "_MOST_ITERATIONS", 1)
    models.customer_return_model(sales, customers)
    assert "the return model stopped after 1 iterations" in caplog.text


def test_forecast_beats_trailing_mean_without_future_leakage(spark, data_dirs):
    sales, customers = read_tables(spark, data_dirs["sample"], "ventas", "clientes")
    statement = """
        SELECT ciudad, count(*) / 28 FROM ventas JOIN clientes USING (id_cliente)
        WHERE DATE '2025-12-04' - fecha BETWEEN 1 AND 28 GROUP BY ALL"""
    baseline = dict(run_exact_query(data_dirs["sample"], statement))
    rows = models.city_forecast(sales, customers).collect()
    squared_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert squared_error <= 0.9 * sum(
        (baseline.get(row.ciudad, 0) - row.actual) ** 2 for row in rows
    )

    train_only_forecast = models.city_forecast(
        sales.where("fecha < DATE '2025-12-04'"), customers
    )
    assert_same_rows(
        train_only_forecast.drop("actual"),
        [(r.ciudad, r.fecha, r.forecast) for r in rows],
    )


def test_forecast_reproduces_weekly_seasonality(spark):
    days = [date(2025, 12, 31) - timedelta(offset) for offset in range(28 + 140)]
    sale_dates = [day for day in days for _ in range(30 if day.weekday() == 5 else 10)]
    sales = make_table(
        spark, "ventas", [(n, 1, None, day, None) for n, day in enumerate(sale_dates)]
    )
    rows = models.city_forecast(
        sales, make_table(spark, "clientes", [(1, "N", 1, None)])
    ).collect()
    assert len(rows) == 28
    assert all(row.forecast == pytest.approx(row.actual, rel=0.03) for row in rows)


@both_datasets
def test_recommendations_are_unpurchased_complete_and_beat_best_sellers(
    spark, data_dirs, tables
):
    statement = """
        SELECT id_cliente, id_producto, fecha < DATE '2025-10-01'
        FROM ventas JOIN clientes USING (id_cliente) JOIN productos USING (id_producto)
        WHERE fecha IS NOT NULL"""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    buyers = defaultdict(set)
    for customer, product, before_cutoff in run_exact_query(
        data_dirs[tables], statement
    ):
        (train_purchases if before_cutoff else holdout_purchases)[customer].add(product)
        if before_cutoff:
            buyers[product].add(customer)
    recommendations = defaultdict(dict)
    recommendations_df = queries.product_recommendations(spark, data_dirs[tables])
    for customer, rank, product in recommendations_df.collect():
        recommendations[customer][rank] = product

    best_sellers = sorted(buyers, key=lambda product: (-len(buyers[product]), product))
    hits = baseline_hits = 0
    assert set(recommendations) <= set(train_purchases)
    for customer, products in train_purchases.items():
        eligible = [product for product in best_sellers if product not in products]
        recommended = set(recommendations[customer].values())
        assert sorted(recommendations[customer]) == list(range(1, len(recommended) + 1))
        assert len(recommended) == min(5, len(eligible)) and recommended <= set(
            eligible
        )
        hits += bool(recommended & holdout_purchases[customer])
        baseline_hits += bool(set(eligible[:5]) & holdout_purchases[customer])
    assert hits > 1.2 * baseline_hits or tables == "awkward"


def test_recommendations_ignore_sales_after_cutoff(spark, data_dirs):
    sales, *dimensions = read_tables(
        spark, data_dirs["sample"], "ventas", "clientes", "productos"
    )
    train_sales = sales.where("fecha < DATE '2025-10-01'").repartition(3)
    assert_same_rows(
        recommend_products(train_sales, *dimensions),
        recommend_products(sales, *dimensions),
    )


def test_num_blocks_grows_only_to_limit_block_size():
    assert (
        _choose_num_blocks(100)
        == _choose_num_blocks(3_000_000)
        == _choose_num_blocks(30_000_000)
        == _choose_num_blocks(120_000_000)
    )
    for num_purchases in (200_000_000, 10**10):
        assert (
            16_000_000 < num_purchases / _choose_num_blocks(num_purchases) <= 32_000_000
        )


def test_recommend_products_materializes_purchases_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "acopio.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    recommend_products(
        make_table(
            spark, "ventas", [(n, n % 2, n, date(2025, 1, 1), 1) for n in range(6)]
        ),
        make_table(spark, "clientes", [(n, "N", 1, "C") for n in range(2)]),
        make_table(spark, "productos", [(n, "P", 1.0) for n in range(6)]),
    )
    scratch_tables = [
        pd.read_parquet(table_dir) for table_dir in tmp_path.glob("*/table-*")
    ]
    assert sum("times" in table for table in scratch_tables) == 1


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    purchases = [(1, product) for product in range(100)] + [
        (2, 100),
        (3, 101),
        (3, 100),
    ]
    recommendations = recommend_products(
        make_table(
            spark,
            "ventas",
            [(n, *pair, date(2025, 1, 1), 1) for n, pair in enumerate(purchases)],
        ),
        make_table(spark, "clientes", [(n, "N", 1, "C") for n in (1, 2, 3)]),
        make_table(spark, "productos", [(n, "P", 1.0) for n in range(200)]),
    )
    assert collect_sorted_rows(recommendations.where("id_cliente = 1")) == [
        (1, 1, 100),
        (1, 2, 101),
    ]
    assert collect_sorted_rows(
        recommendations.where("id_cliente = 2").select("place", "id_producto")
    )[0] == (1, 101)


@pytest.fixture(scope="module")
def listings(spark, data_dirs):
    return materialize(
        extract_track_listings(read_table(spark, data_dirs["sample"], "search_pages"))
    )


def overwrite_holdout_values(listings, column: str, value):
    is_held_out = F.length("track_name") % 5 == 0
    return listings.withColumn(
        column, F.when(is_held_out, value).otherwise(F.col(column))
    )


def test_predicts_genres_without_holdout_leakage(listings):
    predictions = to_pandas(predict_genres(listings))
    holdout = predictions[predictions.held_out]
    assert (
        len(holdout) >= 200
        and (holdout.predicted_genre == holdout.main_genre).mean() >= 0.9
    )
    masked_predictions = to_pandas(
        predict_genres(overwrite_holdout_values(listings, "genre", "hidden"))
    )
    assert masked_predictions.predicted_genre.equals(predictions.predicted_genre)


def test_genre_prediction_uses_all_albums_and_duration(spark):
    genre_profiles = [
        ("salsa", "Bailes", 200),
        *[("rock", "Ruido", 200)] * 2,
        ("jazz", None, 900),
    ]
    rows = [(f"t{n:03}", *genre_profiles[n % 4]) for n in range(80)]
    # Five-letter titles are held out. The predictive album sorts neither first nor last by name.
    rows += [("album", "pop", album, 200) for album in ("A single", "Bailes", "Zumo")]
    rows += [("timed", "pop", None, 901), ("plain", "pop", None, None)]
    listings = local_table(
        spark,
        [
            (name, name, [name], *attributes, seconds and seconds * 1000)
            for name, *attributes, seconds in rows
        ],
        "track_name string, artist string, credits array<string>, genre string, album string, "
        "duration_ms bigint",
    )
    predictions = (
        predict_genres(listings)
        .where("held_out")
        .select("track_name", "predicted_genre")
    )
    assert collect_sorted_rows(predictions) == [
        ("album", "salsa"),
        ("plain", "rock"),
        ("timed", "jazz"),
    ]


def test_predicts_popularity_without_holdout_leakage(listings):
    predictions = to_pandas(predict_popularity(listings))
    assert predictions.predicted_popularity.between(0, 100).all()
    holdout = predictions[predictions.held_out].dropna()
    train_mean = predictions.known_popularity[~predictions.held_out].mean()
    mae = (holdout.predicted_popularity - holdout.known_popularity).abs().mean()
    assert (
        len(holdout) >= 200
        and mae <= 0.7 * (train_mean - holdout.known_popularity).abs().mean()
    )
    masked_predictions = to_pandas(
        predict_popularity(overwrite_holdout_values(listings, "popularity", 1))
    )
    assert np.allclose(
        masked_predictions.predicted_popularity, predictions.predicted_popularity
    )
