"""Materialize intermediate results in the cluster's shared checkpoint folder.

The data survives executor loss, so recovery only requires a re-read instead of recomputing a long
or nondeterministically partitioned lineage.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from acopio.sources.filesystem import locate

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")
_folder_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="acopio-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this Spark application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark)}/acopio-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and Spark knows its size."""
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    _tables_in_scope.get([]).append(path)
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folder_by_table[table] = path
    return table


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the named aggregates, computed in the same pass."""
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *aliased_metrics)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within the block.

    Use this for work that ends in a write. DataFrames used after the block must not depend on
    those tables.
    """
    table_paths: list[str] = []
    token = _tables_in_scope.set(table_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in table_paths:
            _delete_scratch_folder(spark, path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    with scratch_scope(spark):
        table = materialize(compute())
        _tables_in_scope.get().remove(_folder_by_table[table])
    _tables_in_scope.get([]).append(_folder_by_table[table])
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize`` in this run. They must not be read again."""
    for table in tables:
        _delete_scratch_folder(table.sparkSession, _folder_by_table.pop(table))


def _delete_scratch_folder(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = locate(spark, scratch_path)
    fs.delete(hadoop_path, True)
