"""Delivery lag and correction history of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.batch.transactions import DETAIL_VALUES, get_valid_details
from acopio.functions.calendar import month_label
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import with_lag


def compute_delivery_lag(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the median, p99 and maximum days to first delivery per transaction month.

    Use this to decide how long to wait before closing a month. The quantiles are exact and are
    computed from a histogram of the lag in days.
    """
    received_dates = files.select("file_id", F.to_date("received_at").alias("received"))
    first_deliveries = (
        lookup_join(get_valid_details(lines), received_dates, "file_id", skew_of=lines)
        .groupBy("txn_ref")
        .agg(
            F.min(F.struct("file_id", "line_no", "txn_time", "received")).alias("first")
        )
        .select("first.*")
    )
    month_window = Window.partitionBy("txn_month")
    return (
        first_deliveries.groupBy(
            month_label("txn_time").alias("txn_month"),
            F.datediff("received", F.to_date("txn_time")).alias("days"),
        )
        .count()
        .withColumn("so_far", F.sum("count").over(month_window.orderBy("days")))
        .withColumn("total", F.sum("count").over(month_window))
        .groupBy("txn_month")
        .agg(
            F.sum("count").alias("transactions"),
            F.expr("min(IF(2 * so_far >= total, days, NULL)) AS median_days"),
            F.expr("min(IF(100 * so_far >= 99 * total, days, NULL)) AS p99_days"),
            F.max("days").alias("max_days"),
        )
    )


def find_corrections(lines: DataFrame) -> DataFrame:
    """Return one row per value that changed between consecutive versions of a transaction.

    This provides an audit trail, since the current transactions table keeps no history.
    """
    string_values = F.array(*(F.col(name).cast("string") for name in DETAIL_VALUES))
    versions = with_lag(
        get_valid_details(lines).select(
            "txn_ref", "file_id", "line_no", string_values.alias("new_value")
        ),
        ["txn_ref"],
        ["file_id", "line_no"],
        previous_file_id="file_id",
        old_value="new_value",
    )
    return (
        versions.where("old_value != new_value")
        .withColumn("name", F.lit(list(DETAIL_VALUES)))
        .select(
            "txn_ref",
            "file_id",
            "line_no",
            "previous_file_id",
            F.inline(F.arrays_zip("name", "old_value", "new_value")),
        )
        .where("old_value IS DISTINCT FROM new_value")
    )
