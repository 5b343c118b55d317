"""Sales export job: build the five standard reports from one snapshot and publish them together."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.functions.money import to_money
from acopio.sales import reports
from acopio.sales.star import STAR_TABLES
from acopio.session import run_in_parallel
from acopio.sources.delimited import read_csv, write_csv
from acopio.sources.outputs import Output, replacing
from acopio.sources.scratch import materialize, scratch_folder, scratch_scope
from acopio.sources.tables import read_checked_table

REPORTS_FOLDER = "reports"

# Report name -> (schema, sales count column).
REPORT_FILES = {
    "sales_customer_spend": (
        "nombre string, ciudad string, num_compras bigint, unidades_totales bigint, "
        "monto_total double",
        "num_compras",
    ),
    "sales_top_products": (
        "nombre_producto string, unidades_vendidas bigint, num_transacciones bigint",
        "num_transacciones",
    ),
    "sales_city_month": (
        "ciudad string, mes string, transacciones bigint, unidades bigint",
        "transacciones",
    ),
    "sales_inactive_customers": (
        "id_cliente bigint, nombre string, ciudad string",
        None,
    ),
    "sales_city_ranking": (
        "ciudad string, total_compras bigint, monto_total double, ticket_promedio double, "
        "ranking int",
        "total_compras",
    ),
}


def export_reports(spark: SparkSession, data_dir: str, output_dir: str) -> list[Output]:
    """Write each report as CSV to ``<output_dir>/reports/<name>``.

    All reports use the same input file listing, so they stay consistent even while new sales
    arrive. The three that need only per-customer totals share one scan of the sales table.
    The previous reports are replaced only once all five new ones are complete.
    """
    sales, customers, products = (
        read_checked_table(spark, data_dir, name) for name in STAR_TABLES
    )
    with scratch_scope(spark), replacing(
        spark, output_dir, REPORTS_FOLDER
    ) as staging_dir:
        customer_sales = sales.where("id_cliente IS NOT NULL")
        spend = materialize(
            reports.spend_by_customer(customer_sales, products, all_buyers=True)
        )
        star_tables = (sales, customers, products)
        report_builders = {
            "sales_customer_spend": partial(
                reports.customer_spend, *star_tables, spend
            ),
            "sales_top_products": partial(reports.top_products, sales, products),
            "sales_city_month": partial(reports.city_month, sales, customers),
            "sales_inactive_customers": partial(
                reports.inactive_customers, spend, customers
            ),
            "sales_city_ranking": partial(reports.city_ranking, *star_tables, spend),
        }

        def write_report(name: str) -> Output:
            row_count = write_csv(
                _format_amounts(report_builders[name]()), f"{staging_dir}/{name}"
            )
            return Output(name, f"{output_dir}/{REPORTS_FOLDER}/{name}", row_count)

        return run_in_parallel(
            spark, *(partial(write_report, name) for name in report_builders)
        )


def _format_amounts(report: DataFrame) -> DataFrame:
    """Cast double columns to two-place decimals to avoid scientific notation such as 1.2345E8."""
    amount_cols = [name for name, dtype in report.dtypes if dtype == "double"]
    return report.withColumns({name: to_money(F.col(name)) for name in amount_cols})


def sales_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports to a scratch directory and read back each one's row and sales counts."""
    summaries = []
    for output in export_reports(spark, data_dir, scratch_folder(spark, "reports")):
        schema, sales_column = REPORT_FILES[output.name]
        summaries.append(
            read_csv(spark, output.path, schema).selectExpr(
                f"'{output.name}' AS report",
                "count(*) AS row_count",
                f"coalesce(sum({sales_column or 0}), 0) AS sales_counted",
            )
        )
    return reduce(DataFrame.unionByName, summaries)
