"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from acopio.batch.layout import Field
from acopio.batch.records import filter_record_lines, drop_header_and_trailer
from acopio.catalog.tracks import get_latest_listings
from acopio.cli import discover_queries
from acopio.sales.customers import _build_one_edit_edges
from acopio.sales.reports import top_products_by_city
from acopio.sales.trends import repurchase_intervals
from acopio.sources.tables import local_table, read_table
from tests.support import collect_sorted_rows, make_table


@pytest.fixture
def plan(spark, data_dirs, capsys, configure):
    """Return a function that captures the physical plan of a DataFrame or named query."""
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def get_physical_plan(query) -> str:
        if isinstance(query, str):
            query = discover_queries()[query](spark, data_dirs["sample"])
        query.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_catalog_ranked_uses_one_shuffle_and_one_full_json_parse(plan):
    physical_plan = plan("catalog_ranked")
    assert physical_plan.count("Exchange") == 1
    assert physical_plan.count("lambdafunction(from_json") == 1
    assert "Python" not in physical_plan and "Arrow" not in physical_plan


def test_http_status_and_page_offset_filters_are_pushed_down(plan):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan("catalog_flatten"))
    assert (
        "EqualTo(http_status,200)" in pushed_filters
        and "In(page_offset, [0,10,20,30,40])" in pushed_filters
    )


def test_latest_listings_pushes_down_market_filter_and_window_group_limit(
    spark, data_dirs, plan
):
    search_pages = read_table(spark, data_dirs["sample"], "search_pages").where(
        "country = 'CO'"
    )
    physical_plan = plan(get_latest_listings(search_pages))
    assert "EqualTo(country,CO)" in physical_plan
    assert re.search(r"WindowGroupLimit .*rank.*Partial", physical_plan)


def test_dropping_header_and_trailer_does_not_shuffle_lines(spark, data_dirs, plan):
    lines = read_table(spark, data_dirs["sample"], "batch_lines")
    records = filter_record_lines(lines, [Field("a", 1, 9)])
    streamed_side, _, broadcast_side = plan(records).partition("BroadcastExchange")
    assert "Exchange" not in streamed_side and "line_text" not in broadcast_side


def test_lines_are_bloom_filtered_before_shuffle_when_files_cannot_be_broadcast(
    spark, data_dirs, plan, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lines = read_table(spark, data_dirs["sample"], "batch_lines")
    physical_plan = plan(drop_header_and_trailer(lines))
    (below_shuffle,) = re.findall(
        r"Exchange hashpartitioning.*\n.*line_text.*\n(.*)", physical_plan
    )
    assert "Filter" in below_shuffle and "_bits" in below_shuffle


def test_city_ranking_scans_sales_once_and_ranks_after_aggregation(plan):
    physical_plan = plan("sales_city_ranking")
    assert physical_plan.count("ventas.parquet") == 1
    assert re.search(
        r"Exchange SinglePartition.*\n.*HashAggregate\(keys=\[ciudad", physical_plan
    )


@pytest.mark.parametrize("name", ["sales_customer_spend", "sales_city_ranking"])
def test_amounts_are_summed_as_integers(plan, name):
    sum_inputs = re.findall(r"partial_sum\((\W*\w+)", plan(name))
    assert "coalesce" in sum_inputs and "amount" not in sum_inputs


def test_one_edit_edges_shuffle_hashes_instead_of_name_text(spark, plan):
    schema = "edad bigint, city string, name string, first_id bigint"
    physical_plan = plan(
        _build_one_edit_edges(local_table(spark, [(1, "cali", "ana", 1)], schema))
    )
    shuffle_match = re.search(
        r"Exchange hashpartitioning\(hash#\d+L, \d+\).*\n.*Project (.*)", physical_plan
    )
    assert re.fullmatch(
        r"\[first_id#\d+L, cut#\d+, xxhash64\(.*\) AS hash#\d+L\]", shuffle_match[1]
    )


def test_top_products_reads_two_columns_and_avoids_global_sort(plan):
    physical_plan = plan("sales_top_products")
    assert "ReadSchema: struct<id_producto:bigint,cantidad:bigint>" in physical_plan
    assert (
        "TakeOrderedAndProject" in physical_plan
        and "rangepartitioning" not in physical_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_customer_scores",
        "sales_product_abc",
        "sales_revenue_cube",
        "batch_double_charges",
        "batch_merchant_settlement",
        "catalog_genre_overlap",
    ],
)
def test_plan_has_no_single_partition_exchange_or_keyless_join(plan, name):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan(name))


@pytest.fixture
def busy_shop(spark, configure):
    """Return a partition count above the default parallelism and sales tables sized to need it."""
    configure({"spark.acopio.rowsPerTask": 6})
    num_partitions = spark.sparkContext.defaultParallelism + 9
    sales = [
        (n, 1, n % 2, date(2025, 1, 1 + n % 6), 1) for n in range(6 * num_partitions)
    ]
    return num_partitions, (
        make_table(spark, "ventas", sales),
        make_table(spark, "clientes", [(1, "N", 30, "Pasto")]),
        make_table(spark, "productos", [(0, "Pan", 1.0), (1, "Sal", 1.0)]),
    )


def test_top_products_by_city_scales_partitions_with_row_count(busy_shop, plan):
    num_partitions, tables = busy_shop
    top_products = top_products_by_city(*tables)
    units_sold = 3 * num_partitions
    partition_counts = re.findall(
        r"hashpartitioning\(ciudad.*id_producto#\d+L, (\d+)\)", plan(top_products)
    )
    assert partition_counts == [str(num_partitions)]
    assert collect_sorted_rows(top_products) == [
        ("Pasto", "2025-01", 1, 0, "Pan", units_sold, units_sold),
        ("Pasto", "2025-01", 2, 1, "Sal", units_sold, units_sold),
    ]


def test_repurchase_intervals_scales_partitions_with_row_count(busy_shop, plan):
    num_partitions, tables = busy_shop
    intervals = repurchase_intervals(*tables)
    partition_counts = re.findall(
        r"hashpartitioning\(id_cliente.*id_producto.*, (\d+)\)", plan(intervals)
    )
    assert partition_counts == [str(num_partitions)] * 2
    assert collect_sorted_rows(intervals) == [(0, 1, 1, 2.0), (1, 1, 1, 2.0)]
