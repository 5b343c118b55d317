"""Test the sales queries on a small dataset against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from acopio.sales.master import merge_customers
from tests.support import (
    NOON,
    assert_same_rows,
    collect_sorted_rows,
    run_named_queries,
    make_table,
    write_tables,
)

AUG_1 = date(2025, 8, 1)
AUG_11 = date(2025, 8, 11)
OCT_1 = date(2025, 10, 1)

CUSTOMERS = [
    (1, "Ana", 34, "Cali"),
    (2, "Ana", 61, "Cali"),
    (3, "Luis", None, None),
    (4, " ÁNAS", 34, "cali"),
    (5, "Anas", 34, "cali"),
]
PRODUCTS = [
    (1, "Pan", 2.0),
    (2, "Pan", 1.005),
    (3, "Sal", 10.0),
    (4, None, None),
    (5, "Té", 1.0),
    (6, "Ají", 3.0),
    (7, "Miel", 5.0),
    (8, "Ron", 50.0),
]
SALES = [
    (1, 1, 1, AUG_1, 2),
    (2, 1, 2, AUG_1, 3),
    (3, 1, 1, AUG_11, 1),
    (4, 1, 1, OCT_1, 1),
    (5, 2, 1, AUG_1, 5),
    (6, 2, 2, AUG_1, 1),
    (7, 2, 3, AUG_1, 2),
    (8, 3, 4, AUG_11, 7),
    (9, 3, 7, None, None),
    (10, None, 5, AUG_1, 1),
    (11, 404, 6, None, 1),
    (12, 4, 404, None, -1),
]
LOADS = [
    (1, 1, NOON, 1, 1, " 2025-08-31", "+4"),
    (1, 1, NOON, 1, 1, " 2025-08-31", "+4"),
    (1, 2, NOON, 1, 1, "2025-02-30", "x"),
    (2, 1, NOON, 3, 1, "2025-09-01", "1.5"),
    (2, 2, NOON, 3, None, "", ""),
]

EXPECTED = {
    "sales_customer_spend": [
        ("Ana", "Cali", 3, 8, 31.01),
        ("Ana", "Cali", 4, 7, 11.03),
        ("Luis", None, 2, 7, None),
    ],
    # Té and Ají tie for fifth place.
    "sales_top_products": [
        ("Pan", 9, 4),
        (None, 7, 1),
        ("Pan", 4, 2),
        ("Sal", 2, 1),
        ("Té", 1, 1),
    ],
    "sales_city_month": [
        ("Cali", "2025-08", 6, 14),
        ("Cali", "2025-10", 1, 1),
        ("cali", None, 1, -1),
        (None, "2025-08", 1, 7),
        (None, None, 1, None),
    ],
    "sales_inactive_customers": [(5, "Anas", "cali")],
    "sales_products_sold_once": [
        ("Sal", 2, 1),
        (None, 7, 1),
        ("Té", 1, 1),
        ("Ají", 1, 1),
        ("Miel", None, 1),
    ],
    "sales_top_pair": [(2, 3, "Ana", "Sal", 20.0)],
    "sales_top_products_by_city": [
        ("Cali", "2025-08", 1, 1, "Pan", 8, 3),
        ("Cali", "2025-08", 2, 2, "Pan", 4, 2),
        ("Cali", "2025-08", 3, 3, "Sal", 2, 1),
        ("Cali", "2025-10", 1, 1, "Pan", 1, 1),
        (None, "2025-08", 1, 4, None, 7, 1),
        (None, None, 1, 7, "Miel", None, 1),
    ],
    "sales_city_month_trend": [
        ("Cali", "2025-08", 6, 14, None, None, 14),
        ("Cali", "2025-09", 0, 0, -1.0, None, 14),
        ("Cali", "2025-10", 1, 1, None, None, 15),
        (None, "2025-08", 1, 7, None, None, 7),
        (None, "2025-09", 0, 0, -1.0, None, 7),
        (None, "2025-10", 0, 0, None, None, 7),
    ],
    "sales_revenue_cube": [
        (0, "Cali", 2025, 30, 4, 1, 11.03),
        (0, "Cali", 2025, 60, 3, 1, 31.01),
        (0, None, 2025, None, 1, 1, None),
        (0, None, None, None, 1, 1, None),
        (1, "Cali", 2025, None, 7, 2, 42.04),
        (1, None, 2025, None, 1, 1, None),
        (1, None, None, None, 1, 1, None),
        (2, "Cali", None, 30, 4, 1, 11.03),
        (2, "Cali", None, 60, 3, 1, 31.01),
        (2, None, None, None, 2, 1, None),
        (3, "Cali", None, None, 7, 2, 42.04),
        (3, None, None, None, 2, 1, None),
        (4, None, 2025, 30, 4, 1, 11.03),
        (4, None, 2025, 60, 3, 1, 31.01),
        (4, None, 2025, None, 1, 1, None),
        (4, None, None, None, 1, 1, None),
        (5, None, 2025, None, 8, 3, 42.04),
        (5, None, None, None, 1, 1, None),
        (6, None, None, 30, 4, 1, 11.03),
        (6, None, None, 60, 3, 1, 31.01),
        (6, None, None, None, 2, 1, None),
        (7, None, None, None, 9, 3, 42.04),
    ],
    "sales_lapsed_customers": [
        (2, "Ana", "Cali", AUG_1, 3),
        (3, "Luis", None, AUG_11, 1),
    ],
    "sales_customer_scores": [
        (1, OCT_1, 4, 11.03, 4, 4, 2, 2),
        (2, AUG_1, 3, 31.01, 1, 2, 4, 1),
        (3, AUG_11, 1, 0.0, 2, 1, 1, 3),
    ],
    "sales_product_abc": [
        (3, 20.0, 20 / 46.04, "A"),
        (1, 18.0, 38 / 46.04, "A"),
        (2, 4.04, 42.04 / 46.04, "B"),
        (6, 3.0, 45.04 / 46.04, "B"),
        (5, 1.0, 1.0, "C"),
        *((product, 0.0, None, "none") for product in (4, 7, 8)),
    ],
    "sales_cohort_retention": [("2025-08", 0, 3, 3, 1.0), ("2025-08", 2, 1, 3, 1 / 3)],
    # The five baskets are {1, 2}, {1}, {1}, {1, 2, 3} and {4}.
    "sales_basket_pairs": [(1, 2, 2, 4, 2, 0.5, 1.25)],
    "sales_frequent_itemsets": [("1", 1, 4, 0.8), ("2", 1, 2, 0.4), ("1,2", 2, 2, 0.4)],
    "sales_heavy_pairs_approx": [
        (1, 1, 3),
        *((*pair, 1) for pair in [(1, 2), (2, 1), (2, 2), (2, 3), (3, 4), (3, 7)]),
        (404, 6, 1),
        (4, 404, 1),
    ],
    "sales_repurchase_intervals": [
        (1, 2, 1, 30.5),
        (2, 2, 0, None),
        (3, 1, 0, None),
        (4, 1, 0, None),
    ],
    "sales_append_load": [
        (1, 1, "accepted", 13, 1, 1, date(2025, 8, 31), 4),
        (1, 2, "bad_date", None, 1, 1, None, None),
        (2, 1, "bad_quantity", None, 3, 1, None, None),
        (2, 2, "accepted", 14, 3, None, None, None),
    ],
    "sales_city_month_merge": [
        ("Cali", "2025-08", 7, 18, 1),
        ("Cali", "2025-10", 1, 1, None),
        ("cali", None, 1, -1, None),
        (None, "2025-08", 1, 7, None),
        (None, None, 2, None, 2),
    ],
    "customer_identity_clusters": [
        (1, 1, 3),
        (2, 2, 1),
        (3, 3, 1),
        (4, 1, 3),
        (5, 1, 3),
    ],
    "customer_master_merge": [
        (1, 3, "Ana", 34, "cali", 4, 7, 11.03),
        (2, 1, "Ana", 61, "Cali", 3, 8, 31.01),
        (3, 1, "Luis", None, None, 2, 7, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {
        "clientes": CUSTOMERS,
        "productos": PRODUCTS,
        "ventas": SALES,
        "ventas_carga": LOADS,
    }
    return run_named_queries(
        spark, EXPECTED, write_tables(tmp_path_factory.mktemp("shop"), **tables)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_merge_customers_only_remaps_known_customer_ids_in_sales(spark, tmp_path):
    customers_df = make_table(spark, "clientes", CUSTOMERS)
    sales_df = make_table(spark, "ventas", SALES)
    merge_customers(customers_df, sales_df, str(tmp_path))
    mapping_df = spark.read.parquet(str(tmp_path / "person_of_customer"))
    assert collect_sorted_rows(mapping_df) == [(1, 1), (2, 2), (3, 3), (4, 1), (5, 1)]
    remapped_sales_df = spark.read.parquet(str(tmp_path / "person_sales"))
    assert collect_sorted_rows(remapped_sales_df) == [
        *SALES[:-1],
        (12, 1, 404, None, -1),
    ]
