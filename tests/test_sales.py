"""Tests for sales write jobs and for rules that unordered result comparisons cannot verify."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations
from os.path import commonprefix
from pathlib import Path

import pytest
from acopio.plans.sales_export import REPORT_FILES, export_reports
from acopio.sales import queries, reports
from acopio.sales.customers import identity_clusters
from acopio.sales.facts import audit_integrity, publish_fact_table, rebuild_fact_month
from acopio.sales.loading import PrimaryKeyError, load_star_schema
from acopio.sales.star import STAR_TABLES, total_amount, with_amount
from acopio.sources.delimited import read_csv, write_exact_csv
from acopio.sources.tables import read_table, read_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    collect_sorted_rows,
    make_table,
    write_tables,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)


def test_city_ranking_ties_on_equal_revenue_and_counts_unpriced_sales_in_average(spark):
    customers = make_table(
        spark, "clientes", [(n, "N", 1, city) for n, city in enumerate("ABCD")]
    )
    products = make_table(
        spark, "productos", [(1, "P", 0.1), (2, "Q", 0.2), (3, "R", 0.3)]
    )
    purchases = [
        (0, 1, 1),
        (0, 2, 1),
        (1, 3, 1),
        (2, 1, 1),
        (2, 1, None),
        (2, 404, 9),
        (3, 1, None),
    ]
    sales = make_table(
        spark, "ventas", [(n, c, p, None, q) for n, (c, p, q) in enumerate(purchases)]
    )
    assert [
        tuple(row) for row in reports.city_ranking(sales, customers, products).collect()
    ] == [
        ("A", 2, 0.3, 0.15, 1),
        ("B", 1, 0.3, 0.3, 1),
        ("C", 2, 0.1, 0.05, 3),
        ("D", 1, None, None, 4),
    ]


def test_totals_are_exact_for_quantities_and_prices_of_any_size(spark):
    rng = random.Random(2)
    prices = [0.01, -19.99, 999_999_999.99, 1e9, 1.25e15]
    quantities = [0, -1, 10**7, -(10**7), 10**7 + 1, 2**63 - 1, -(2**63)]
    quantities += [rng.randrange(-(10**digits), 10**digits) for digits in range(1, 19)]
    sales_rows = [(n, n % 40, n % 5, None, rng.choice(quantities)) for n in range(200)]
    expected_cents = Counter()
    for _, customer, product, _, units in sales_rows:
        expected_cents[customer] += units * int(Decimal(str(prices[product])) * 100)
    products = make_table(
        spark, "productos", [(n, "P", price) for n, price in enumerate(prices)]
    )
    priced_sales = with_amount(make_table(spark, "ventas", sales_rows), products)
    totals = priced_sales.groupBy("id_cliente").agg(total_amount()).collect()
    assert dict(totals) == {
        customer: Decimal(f"{n}e-2") for customer, n in expected_cents.items()
    }


def test_identity_clusters_match_brute_force_pairwise_comparison(spark):
    def is_within_one_edit(a: str, b: str) -> bool:
        prefix_len = len(commonprefix([a, b]))
        return (
            a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
            or a[prefix_len:] == b[prefix_len + 1 :]
        )

    rng = random.Random(8)
    names = ["".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(300)]
    rows = [
        (n, name, rng.randrange(2), rng.choice("xy")) for n, name in enumerate(names)
    ]
    cluster_ids = list(range(300))
    for (a, name_a, *attrs_a), (b, name_b, *attrs_b) in combinations(rows, 2):
        if attrs_a == attrs_b and is_within_one_edit(name_a, name_b):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    expected = [
        (n, cluster_id, cluster_ids.count(cluster_id))
        for n, cluster_id in enumerate(cluster_ids)
    ]
    assert (
        collect_sorted_rows(identity_clusters(make_table(spark, "clientes", rows)))
        == expected
    )


def write_csv_inputs(spark, data_dir: str, csv_dir: Path, **overrides) -> str:
    for name in STAR_TABLES:
        df = overrides.get(name) or read_table(spark, data_dir, name)
        write_exact_csv(df, str(csv_dir / f"{name}.csv"))
    return str(csv_dir)


def test_csv_load_is_lossless_and_idempotent(spark, data_dirs, tmp_path):
    csv_dir = write_csv_inputs(spark, data_dirs["awkward"], tmp_path / "csv")
    load_star_schema(spark, csv_dir, str(tmp_path))
    load_star_schema(spark, csv_dir, str(tmp_path))
    for name in STAR_TABLES:
        loaded_df, source_df = (
            read_table(spark, d, name) for d in (str(tmp_path), data_dirs["awkward"])
        )
        assert repr(collect_sorted_rows(loaded_df)) == repr(
            collect_sorted_rows(source_df)
        )


def test_single_csv_with_multiline_values_is_loaded_by_multiple_tasks(
    spark, configure, data_dirs, tmp_path
):
    rows = [(n, f'Ana\n"{n}",\r\n%0A', n, ["", None, "\n"][n % 3]) for n in range(3000)]
    customers = make_table(spark, "clientes", rows).coalesce(1)
    csv_dir = write_csv_inputs(
        spark, data_dirs["awkward"], tmp_path / "csv", clientes=customers
    )
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    load_star_schema(spark, csv_dir, str(tmp_path))
    loaded_df = read_table(spark, str(tmp_path), "clientes")
    assert collect_sorted_rows(loaded_df) == rows and len(loaded_df.inputFiles()) > 4


@pytest.mark.parametrize(
    "ids, fault", [((1, 1), "is 1 in 2"), ((1, None), "is null in 1")]
)
def test_primary_key_violation_aborts_load_of_all_tables(
    spark, data_dirs, tmp_path, ids, fault
):
    products = make_table(spark, "productos", [(key, "P", 1.0) for key in ids])
    csv_dir = write_csv_inputs(
        spark, data_dirs["awkward"], tmp_path / "csv", productos=products
    )
    with pytest.raises(PrimaryKeyError, match=f"productos: id_producto {fault}"):
        load_star_schema(spark, csv_dir, str(tmp_path))
    assert not list(tmp_path.glob("*.parquet"))


def test_rebuild_fact_month_overwrites_only_the_target_partition(spark, tmp_path):
    days = [JANUARY, FEBRUARY, None]
    sales = make_table(
        spark, "ventas", [(n, 1, 1, day, 1) for n, day in enumerate(days)]
    )
    customers = make_table(spark, "clientes", [])
    old_products, new_products = (
        make_table(spark, "productos", [(1, "P", price)]) for price in (1.0, 2.0)
    )
    publish_fact_table(sales, customers, old_products, str(tmp_path))
    february_files = sorted(tmp_path.glob("sales_facts/mes=2024-02/*"))

    for month in ("2024-01", None):
        rebuild_fact_month(sales, customers, new_products, str(tmp_path), month)
    facts = spark.read.parquet(str(tmp_path / "sales_facts")).select("mes", "monto")
    assert collect_sorted_rows(facts) == [
        ("2024-01", 2.0),
        ("2024-02", 1.0),
        (None, 2.0),
    ]
    assert sorted(tmp_path.glob("sales_facts/mes=2024-02/*")) == february_files


def test_audit_reports_all_violations_for_each_invalid_sale(spark, tmp_path):
    sales_rows = [
        (1, 1, 1, JANUARY, 1),
        (2, None, 1, JANUARY, 0),
        (3, None, 1, JANUARY, 0),
    ]
    audit_integrity(
        make_table(spark, "ventas", sales_rows),
        make_table(spark, "clientes", [(1, "N", 1, "C")]),
        make_table(spark, "productos", [(1, "P", 1.0)]),
        str(tmp_path),
    )
    invalid_sales = spark.read.parquet(str(tmp_path / "faulty_sales")).select(
        "id_venta", "problems"
    )
    shared_problems = ["null_customer", "nonpositive_quantity"]
    assert collect_sorted_rows(invalid_sales) == [
        (2, shared_problems),
        (3, [*shared_problems, "repeated_entry"]),
    ]


def test_reports_preserve_row_order_and_publish_atomically(
    spark, data_dirs, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    outputs = export_reports(spark, data_dirs["sample"], str(tmp_path))
    part_files = sorted(Path(outputs[0].path).glob("*.csv"))
    amounts = [
        line.rpartition(",")[2]
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()[1:]
    ]
    expected = reports.customer_spend(
        *read_tables(spark, data_dirs["sample"], *STAR_TABLES)
    ).collect()
    assert amounts == [
        "" if total is None else f"{total:.2f}" for *_, total in expected
    ]

    published_files = sorted(tmp_path.glob("reports/*/*"))
    monkeypatch.setattr(reports, "city_ranking", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        export_reports(spark, data_dirs["awkward"], str(tmp_path))
    assert sorted(tmp_path.glob("reports/*/*")) == published_files


# Without broadcasts, each of the two joins also scans its join key column to detect skewed keys.
@pytest.mark.parametrize("settings, passes", [({}, 3), (LARGE_INPUT_SETTINGS, 5)])
def test_reports_share_sales_table_scans(
    spark, configure, plans_run, tmp_path, settings, passes
):
    configure(settings)
    data_dir = write_tables(
        tmp_path / "tables",
        ventas=[(n, n % 3, n % 2, JANUARY, 1) for n in range(12)],
        clientes=[(n, "N", 30, "Pasto") for n in range(4)],
        productos=[(0, "Pan", 1.0), (1, "Sal", 2.0)],
    )
    export_reports(spark, data_dir, str(tmp_path))
    assert "".join(plans_run).count("ventas.parquet") == passes


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_SETTINGS])
def test_exported_reports_match_standalone_queries_with_null_unmatched_and_duplicate_ids(
    spark, configure, tmp_path, settings
):
    configure(settings)
    cities = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (2, "C"),
        (3, None),
        (4, "D"),
        (5, "A"),
        (None, "E"),
    ]
    prices = [(1, 0.1), (1, 0.25), (2, None), (3, float("inf")), (None, 9.0)]
    purchases = [
        (1, 1, 2),
        (1, 1, 2),
        (1, 404, 7),
        (2, 404, 1),
        (2, None, 1),
        (3, 2, 5),
        (3, 1, -1),
    ]
    purchases += [(4, 3, None), (404, 1, 1), (None, 2, 2**62), (None, 3, 2**62)]
    data_dir = write_tables(
        tmp_path / "tables",
        ventas=[
            (1, customer, product, JANUARY, units)
            for customer, product, units in purchases
        ],
        clientes=[(key, f"N{key}", 30, city) for key, city in cities],
        productos=[(key, f"P{key}", price) for key, price in prices],
    )
    exported = {
        output.name: collect_sorted_rows(
            read_csv(spark, output.path, REPORT_FILES[output.name][0])
        )
        for output in export_reports(spark, data_dir, str(tmp_path))
    }
    assert exported == {
        name: collect_sorted_rows(getattr(queries, name)(spark, data_dir))
        for name in exported
    }
    assert [row[0] for row in exported["sales_inactive_customers"]] == [5, None]
    assert [row[:3] for row in exported["sales_city_ranking"]] == [
        ("A", 8, 2.8),
        ("B", 4, 1.4),
        ("D", 1, None),
        (None, 3, -0.35),
    ]
