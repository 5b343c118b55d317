"""DataFrame size estimation for broadcast and partitioning decisions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from acopio.session import get_parallelism

BROADCAST_LIMIT_SETTING = "spark.acopio.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 256 * 2**20
_BYTES_PER_VALUE = 16
TASK_ROWS_SETTING = "spark.acopio.rowsPerTask"
_DEFAULT_TASK_ROWS = 500_000


def _estimate_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _variable_width_bytes(column: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(column)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(column).cast("bigint") * 8
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.octet_length(column.cast("string"))
    return None


def _fits_byte_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the measured size of ``df`` is at most ``max_bytes``.

    A cheap row count runs first to avoid scanning the variable-width columns of a far larger table.
    """
    fixed_bytes = df.count() * _BYTES_PER_VALUE * (len(df.columns) + 1)
    sizes = (
        _variable_width_bytes(df[field.name], field.dataType) for field in df.schema
    )
    variable_width_sums = [F.sum(size) for size in sizes if size is not None]
    if fixed_bytes > max_bytes or not variable_width_sums:
        return fixed_bytes <= max_bytes
    return (
        fixed_bytes + sum(size or 0 for size in df.agg(*variable_width_sums).first())
        <= max_bytes
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, from ``spark.acopio.broadcastBytes``.

    Defaults to 1/16 of the driver heap, where Spark builds broadcasts, capped at 256 MiB.
    """
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    default = min(heap_bytes // 16, _DEFAULT_BROADCAST_LIMIT)
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Inputs estimated to be within Spark's auto-broadcast threshold qualify without a scan. Larger
    ones are measured against ``broadcast_limit``. Always false if the session disables broadcasts.
    """
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    return _estimate_bytes(df) <= threshold or _fits_byte_limit(
        df, broadcast_limit(spark)
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too small to yield one split per core."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesOpenCostInBytes(), sql_conf.filesMaxPartitionBytes()
    )
    return _estimate_bytes(df) < get_parallelism(df.sparkSession) * min_split_bytes


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses all cores.

    A large input already has enough splits and is returned unchanged.
    """
    return (
        df.repartition(get_parallelism(df.sparkSession), *keys) if is_small(df) else df
    )


def estimate_task_count(df: DataFrame) -> int:
    """How many tasks fill the cores and get at most ``spark.acopio.rowsPerTask`` rows on average.

    Grouping by a nearly unique key holds about all of a task's rows in memory. Repartitioning by
    that key into this many tasks first keeps that amount the same however large the table is.
    The rows are counted, so pass a table that is cheap to read.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(get_parallelism(spark), math.ceil(df.count() / rows_per_task))
