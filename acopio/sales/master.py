"""Deduplicate customers into one master record per person and reassign their sales to it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.operators.joins import lookup_join
from acopio.sales.customers import identity_clusters
from acopio.sales.reports import spend_by_customer
from acopio.session import run_in_parallel
from acopio.sources.outputs import replacing_together
from acopio.sources.scratch import materialize, scratch_scope

PERSONS = "persons"
PERSON_SALES = "person_sales"
PERSON_OF_CUSTOMER = "person_of_customer"

_ATTRIBUTES = ("nombre", "edad", "ciudad")


def merge_customers(customers: DataFrame, sales: DataFrame, output_dir: str) -> None:
    """Publish ``persons``, ``person_sales`` and ``person_of_customer``, all or nothing.

    Sales with a null or unknown customer are left unchanged.
    """
    spark = customers.sparkSession
    with scratch_scope(spark), replacing_together(spark, output_dir) as staging_dir:
        mapping = materialize(identity_clusters(customers))
        changed_ids = materialize(
            mapping.where("id_cliente != person_id").drop("registrations")
        )
        remapped_sales = lookup_join(
            sales, changed_ids, "id_cliente", "left"
        ).withColumn("id_cliente", F.coalesce("person_id", "id_cliente"))
        tables = {
            PERSONS: build_master_records(customers.join(mapping, "id_cliente")),
            PERSON_SALES: remapped_sales.select(*sales.columns),
            PERSON_OF_CUSTOMER: mapping.drop("registrations"),
        }
        writes = (
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in tables.items()
        )
        run_in_parallel(spark, *writes)


def build_master_records(registrations: DataFrame) -> DataFrame:
    """Select each person's most frequent name, age and city; ties go to the earliest registration.

    An attribute is null only if all its values are null. People with a single registration
    bypass the aggregation.
    """
    group_cols = ["person_id", "registrations"]
    value_counts = (
        registrations.where("registrations > 1")
        .groupingSets(
            [[*group_cols, name] for name in _ATTRIBUTES], *group_cols, *_ATTRIBUTES
        )
        .agg(F.expr("struct(-count(*), min(id_cliente)) AS standing"))
    )
    mode_exprs = (
        f"min_by({name}, IF({name} IS NULL, NULL, standing)) AS {name}"
        for name in _ATTRIBUTES
    )
    singletons = registrations.where("registrations = 1").select(
        *group_cols, *_ATTRIBUTES
    )
    return singletons.unionByName(
        value_counts.groupBy(*group_cols).agg(*map(F.expr, mode_exprs))
    )


def person_spend(
    spark: SparkSession, output_dir: str, products: DataFrame
) -> DataFrame:
    """Return purchase count, units and spend per published master record, including non-buyers."""
    persons = spark.read.parquet(f"{output_dir}/{PERSONS}")
    sales = spark.read.parquet(f"{output_dir}/{PERSON_SALES}")
    spend = spend_by_customer(sales, products).withColumnRenamed(
        "id_cliente", "person_id"
    )
    return (
        persons.join(spend, "person_id", "left")
        .fillna({"num_compras": 0})
        .withColumn("monto_total", F.col("monto_total").cast("double"))
    )
