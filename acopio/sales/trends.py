"""Sales aggregations by time, city and product."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.functions.calendar import month_label, month_start
from acopio.functions.money import to_money
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import with_running_total
from acopio.operators.sizing import estimate_task_count
from acopio.sales.star import filter_dated_sales, total_amount, with_amount, with_city
from acopio.sources.scratch import materialize_with_metrics

MAX_AGE = 119


def city_month_trend(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return monthly sales per city, with growth, prior-year sales and year-to-date units.

    Every city's series is zero-filled from the first to the last month with sales in any city, so a
    window partitioned by city has one row per month.
    """
    monthly, bounds = materialize_with_metrics(
        with_city(filter_dated_sales(sales), customers)
        .groupBy("ciudad", month_start("fecha").alias("month"))
        .agg(F.count("*").alias("sales"), F.sum("cantidad").alias("units")),
        first=F.min("month").cast("string"),
        last=F.max("month").cast("string"),
    )
    start, end = (F.lit(bounds[key]).cast("date") for key in ("first", "last"))
    months = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias(
        "month"
    )
    month_spine = (
        monthly.select("ciudad").distinct().select("ciudad", months, F.lit(0), F.lit(0))
    )
    series = (
        monthly.union(month_spine)
        .repartition("ciudad")
        .groupBy("ciudad", "month")
        .agg(F.sum("sales").alias("transacciones"), F.sum("units").alias("unidades"))
    )
    city_window = Window.partitionBy("ciudad").orderBy("month")
    ytd_window = Window.partitionBy("ciudad", F.year("month")).orderBy("month")
    previous_count = F.lag("transacciones").over(city_window)
    return series.select(
        "ciudad",
        month_label("month").alias("mes"),
        "transacciones",
        "unidades",
        F.try_divide(F.col("transacciones") - previous_count, previous_count).alias(
            "growth"
        ),
        F.lag("transacciones", 12).over(city_window).alias("transacciones_year_before"),
        F.sum("unidades").over(ytd_window).alias("unidades_year_to_date"),
    )


def revenue_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return a cube of sales, exact distinct buyers and revenue by city, year and age band.

    ``rolled_up`` is the grouping ID bitmask: 4 if the city is rolled up, 2 for the year and 1 for
    the age band. A buyer has one city and age, so after pre-aggregating to one row per buyer and
    year, a sum can replace the distinct count. Yearly totals count every row, and totals across
    years count only each buyer's first row.
    """
    buyer_years = (
        with_amount(sales, products)
        .groupBy("id_cliente", F.year("fecha").alias("sale_year"))
        .agg(F.count("*").alias("sales"), total_amount().alias("revenue"))
        .withColumn(
            "nth",
            F.expr("row_number() OVER (PARTITION BY id_cliente ORDER BY sale_year)"),
        )
    )
    age_band = F.expr(f"IF(edad BETWEEN 0 AND {MAX_AGE}, int(edad DIV 10 * 10), NULL)")
    base_aggregates = (
        buyer_years.join(customers, "id_cliente")
        .groupBy("ciudad", "sale_year", age_band.alias("age_band"))
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("revenue").alias("revenue"),
            F.count("*").alias("buyers_in_year"),
            F.expr("count_if(nth = 1) AS new_buyers"),
        )
    )
    return (
        base_aggregates.cube("ciudad", "sale_year", "age_band")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("sales").alias("total_compras"),
            F.expr(
                "IF(grouping(sale_year) = 1, sum(new_buyers), sum(buyers_in_year)) AS buyers"
            ),
            F.sum("revenue").cast("double").alias("monto_total"),
        )
        .select(
            "rolled_up",
            "ciudad",
            "sale_year",
            "age_band",
            "total_compras",
            "buyers",
            "monto_total",
        )
    )


def product_abc(
    sales: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of higher-ranked products.

    A product is ``A`` if that share is below ``a_percent``, ``B`` if it is below ``b_percent``
    and ``C`` otherwise. Products with zero or negative revenue are ``none``.
    """
    units = sales.groupBy("id_producto").agg(
        F.sum(F.col("cantidad").cast("decimal(19,0)")).alias("units")
    )
    revenue = F.coalesce(F.col("units") * to_money(F.col("precio")), F.lit(0))
    product_revenue, metrics = materialize_with_metrics(
        products.join(units, "id_producto", "left")
        .select("id_producto", revenue.alias("revenue"))
        .withColumn("gain", F.expr("CAST(greatest(revenue, 0) AS decimal(38,2))")),
        gain=F.sum("gain"),
    )
    total = F.lit(metrics["gain"] or Decimal(0))
    ranked = with_running_total(
        product_revenue, [F.desc("gain"), "id_producto"], "gain", "so_far"
    )
    preceding_revenue_x100 = (F.col("so_far") - F.col("gain")) * 100
    has_revenue = F.col("gain") > 0
    return ranked.select(
        "id_producto",
        F.col("revenue").cast("double").alias("monto_total"),
        F.when(has_revenue, F.col("so_far").cast("double") / total).alias(
            "cumulative_share"
        ),
        F.when(~has_revenue, "none")
        .when(preceding_revenue_x100 < total * a_percent, "A")
        .when(preceding_revenue_x100 < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def repurchase_intervals(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the buyer count, repeat buyer count and mean days between purchases per product.

    A repeat buyer bought the product on more than one date. Repeat buyers are weighted equally, so
    the walk-in account cannot dominate the mean.

    Most sales have a unique customer-product pair, so the partition count scales with the sales.
    Hot keys are first spread across partitions by date and deduplicated, so the task that
    aggregates a pair receives only its distinct dates.
    """
    keys = ["id_cliente", "id_producto"]
    num_partitions = estimate_task_count(sales)
    purchase_dates = (
        filter_dated_sales(sales)
        .select(*keys, "fecha")
        .repartition(num_partitions, *keys, "fecha")
        .distinct()
    )
    span_days = F.datediff(F.max("fecha"), F.min("fecha"))
    intervals = (
        purchase_dates.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.try_divide(span_days, F.count("*") - 1).alias("days"))
    )
    return (
        lookup_join(
            intervals, customers.select("id_cliente"), "id_cliente", skew_of=sales
        )
        .groupBy("id_producto")
        .agg(
            F.count("*").alias("buyers"),
            F.count("days").alias("repeat_buyers"),
            F.avg("days").alias("mean_days_between"),
        )
        .join(products, "id_producto", "left_semi")
    )
