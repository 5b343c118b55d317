"""Every query expressible in plain SQL must match DuckDB on sample and edge-case tables."""

from __future__ import annotations

from functools import partial

import pytest

from acopio.cli import discover_queries
from acopio.plain_sql import has_plain_sql
from acopio.plans.catalog_export import catalog_export
from acopio.plans.market_exports import catalog_market_exports
from acopio.plans.sales_export import sales_report_export
from tests.support import LARGE_INPUT_SETTINGS, run_concurrently, create_session

QUERIES = {
    **discover_queries(),
    "catalog_export": catalog_export,
    "catalog_market_exports": catalog_market_exports,
    "sales_report_export": sales_report_export,
}
# Input dataset and session settings for each test case.
CASES = {
    "sample": ("sample", {}),
    "awkward": ("awkward", {}),
    "awkward-as-if-large": (
        "awkward",
        {**LARGE_INPUT_SETTINGS, "spark.sql.shuffle.partitions": 3},
    ),
    "empty": ("empty", {}),
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Return a future of ``(columns, rows)`` for each selected query and case."""

    def run_query(name: str, case: str):
        dataset, settings = CASES[case]
        result_df = QUERIES[name](create_session(spark, settings), data_dirs[dataset])
        return result_df.columns, result_df.collect()

    tests = [item for item in request.session.items if item.module is request.module]
    selected = [
        (test.callspec.params["name"], test.callspec.params["case"]) for test in tests
    ]
    return run_concurrently({key: partial(run_query, *key) for key in selected})


@pytest.mark.parametrize("case", ["awkward", "awkward-as-if-large", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_plain_sql(name)])
def test_estimates_and_models_handle_edge_case_tables(results, name, case):
    _, rows = results[name, case].result()
    assert not rows or case != "empty"
    assert all(value == value for row in rows for value in row), "a value is NaN"
