"""Sales ingestion: the initial load from CSV files and subsequent incremental loads."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.functions.calendar import parse_iso_date
from acopio.functions.text import blank_to_null
from acopio.operators.increments import DEFAULT_INCREMENTS, load_incrementally
from acopio.operators.ordering import with_rank
from acopio.sales.reports import activity_by_city_month
from acopio.session import run_in_parallel
from acopio.sources.delimited import read_exact_csv
from acopio.sources.outputs import replacing_together
from acopio.sources.scratch import materialize_with_metrics
from acopio.sources.store import (
    Snapshot,
    StoredTable,
    Transaction,
    period_partition_expr,
    transaction,
)
from acopio.sources.tables import SCHEMAS, read_table, table_path

PRIMARY_KEYS = {
    "clientes": "id_cliente",
    "productos": "id_producto",
    "ventas": "id_venta",
}

SALES = StoredTable("ventas", SCHEMAS["ventas"] + ", load_id bigint, row_no bigint")
REJECTED_SALES = StoredTable(
    "rejected_sales",
    "load_id bigint, row_no bigint, sent_at timestamp_ntz, id_cliente bigint, id_producto bigint, "
    "raw_fecha string, raw_cantidad string, status string",
)


def _aggregate_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ciudad", "mes").agg(
        F.sum("transacciones").alias("transacciones"),
        F.sum("unidades").alias("unidades"),
        F.max("last_load_id").alias("last_load_id"),
    )


CITY_MONTH = StoredTable(
    "city_month",
    "ciudad string, mes string, transacciones bigint, unidades bigint, last_load_id bigint",
    {"period": period_partition_expr("mes")},
    combine=_aggregate_activity,
)


class PrimaryKeyError(ValueError):
    """Raised when a table's primary key contains null or duplicate values."""


def load_star_schema(
    spark: SparkSession, csv_dir: str, data_dir: str, escaped: bool = True
) -> None:
    """Load ``<csv_dir>/<table>.csv`` into typed Parquet tables for downstream jobs.

    Each file is parsed once, and primary keys are validated on the Parquet copy. Existing tables
    are replaced only if all three new ones pass. See ``read_exact_csv`` for ``escaped``.
    """

    def load_table(name: str, target_dir: str) -> None:
        df = read_exact_csv(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name], escaped)
        df.write.parquet(table_path(target_dir, name))
        _check_primary_key(read_table(spark, target_dir, name), name)

    with replacing_together(spark, data_dir) as staging_dir:
        run_in_parallel(
            spark, *(partial(load_table, name, staging_dir) for name in PRIMARY_KEYS)
        )


def _check_primary_key(table: DataFrame, name: str) -> None:
    key = PRIMARY_KEYS[name]
    violation = table.groupBy(key).count().where(f"{key} IS NULL OR count > 1").first()
    if violation is not None:
        value = "null" if violation[key] is None else violation[key]
        raise PrimaryKeyError(
            f"table {name}: {key} is {value} in {violation['count']} row(s)"
        )


def profile_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts for every column of the three tables."""
    profiles = []
    for name in PRIMARY_KEYS:
        table = read_table(spark, data_dir, name)
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({column}) AS null_count, "
            f"count(DISTINCT {column}) AS distinct_count)"
            for column in table.columns
        )
        profile = table.agg(F.expr(f"array({stats_sql}) AS columns"))
        profiles.append(
            profile.select(F.lit(name).alias("table_name"), F.inline("columns"))
        )
    return reduce(DataFrame.unionByName, profiles)


def validate_incoming(incoming: DataFrame) -> DataFrame:
    """Parse the date and quantity of incoming sales and record the outcome in ``status``.

    Blank values become nulls, and nulls are accepted. The original strings are kept in
    ``raw_fecha`` and ``raw_cantidad``.
    """
    raw_date = blank_to_null("raw_fecha")
    raw_quantity = blank_to_null("raw_cantidad")
    parsed = incoming.withColumnsRenamed(
        {"fecha": "raw_fecha", "cantidad": "raw_cantidad"}
    )
    parsed = parsed.withColumns(
        {
            "fecha": parse_iso_date(raw_date),
            "cantidad": F.when(
                raw_quantity.rlike(r"\A[+-]?[0-9]+\z"), raw_quantity.try_cast("bigint")
            ),
        }
    )
    status = (
        F.when(raw_date.isNotNull() & F.isnull("fecha"), "bad_date")
        .when(raw_quantity.isNotNull() & F.isnull("cantidad"), "bad_quantity")
        .otherwise("accepted")
    )
    return parsed.withColumn("status", status)


def init_sales_store(sales: DataFrame, store_dir: str) -> None:
    """Seed a new store with the existing sales; do nothing if it is already initialised."""
    spark = sales.sparkSession
    if Snapshot(spark, store_dir).version:
        return
    with transaction(spark, store_dir) as txn:
        null_bigint = F.lit(None).cast("bigint")
        txn.append(
            SALES, sales.withColumns({"load_id": null_bigint, "row_no": null_bigint})
        )
        txn.properties["last_id"] = sales.agg(F.max("id_venta")).first()[0] or 0


def append_loads(
    incoming: DataFrame, store_dir: str, increments: int = DEFAULT_INCREMENTS
) -> None:
    """Append valid incoming sales with sequential ids and quarantine invalid ones.

    Ids are assigned without gaps in ``load_id``, ``row_no`` order. The highest id is committed
    with the rows, so existing sales are never scanned. Loads already in the ledger are skipped.
    """

    def append_batch(txn: Transaction, batch: DataFrame) -> None:
        validated, metrics = materialize_with_metrics(
            validate_incoming(batch.distinct()),
            accepted=F.expr("count_if(status = 'accepted')"),
        )
        last_id = txn.properties.get("last_id", 0)

        def append_accepted() -> None:
            ranked = with_rank(
                validated.where("status = 'accepted'"), ["load_id", "row_no"], "nth"
            )
            txn.append(SALES, ranked.withColumn("id_venta", F.col("nth") + last_id))

        run_in_parallel(
            txn.spark,
            append_accepted,
            lambda: txn.append(REJECTED_SALES, validated.where("status != 'accepted'")),
        )
        txn.properties["last_id"] = last_id + metrics["accepted"]

    load_incrementally(incoming, "load_id", store_dir, append_batch, increments)


def read_load_results(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each incoming row's assigned id and stored values, or its rejection reason."""
    snapshot = Snapshot(spark, store_dir)
    accepted = (
        snapshot.read(SALES)
        .dropna(subset="load_id")
        .withColumn("status", F.lit("accepted"))
    )
    return accepted.unionByName(
        snapshot.read(REJECTED_SALES), allowMissingColumns=True
    ).select(
        "load_id",
        "row_no",
        "status",
        "id_venta",
        "id_cliente",
        "id_producto",
        "fecha",
        "cantidad",
    )


def init_city_month_store(
    sales: DataFrame, customers: DataFrame, store_dir: str
) -> None:
    """Seed a new store with the city-month report; do nothing if it is already initialised."""
    spark = sales.sparkSession
    if Snapshot(spark, store_dir).version:
        return
    with transaction(spark, store_dir) as txn:
        report = activity_by_city_month(sales, customers)
        txn.append(
            CITY_MONTH, report.withColumn("last_load_id", F.lit(None).cast("bigint"))
        )


def merge_loads_into_city_month(
    incoming: DataFrame,
    customers: DataFrame,
    store_dir: str,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Merge valid sales from new loads into the stored report by month of sale, and return it."""

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        accepted = validate_incoming(batch.distinct()).where("status = 'accepted'")
        delta = activity_by_city_month(
            accepted, customers, F.max("load_id").alias("last_load_id")
        )
        txn.append(CITY_MONTH, delta)

    load_incrementally(incoming, "load_id", store_dir, merge_batch, increments)
    return Snapshot(incoming.sparkSession, store_dir).read(CITY_MONTH)
