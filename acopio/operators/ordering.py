"""Rank, running total and lag without shuffling a whole table or skewed group to one task.

Rows are range-partitioned by sort order into slices. Each slice is processed independently, and
one summary row per slice supplies the state that later slices need. Spark picks range boundaries
from a random sample, so slices are materialized before use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acopio.sources.scratch import materialize_with_metrics

_SLICE = "_slice"
_CARRIED = "_carried"


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, list[int]]:
    """Return rows tagged with a slice id, and the ids in use (at most one per shuffle partition)."""
    ranged_df = df.repartitionByRange(*order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    sliced_df, metrics = materialize_with_metrics(
        ranged_df, slices=F.collect_set(_SLICE)
    )
    return sliced_df, sorted(metrics["slices"])


def _lookup_by_slice(values: Mapping[int, int | Decimal], data_type: str) -> Column:
    """Look up each row's slice id in ``values``, returning null if it is missing."""
    values_csv = ",".join(
        str(values.get(slice_id, "")) for slice_id in range(max(values, default=0) + 1)
    )
    return F.get(
        F.split(F.lit(values_csv), ",").try_cast(f"array<{data_type}>"), F.col(_SLICE)
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, slice_ids: list[int], agg_expr: Column
) -> Column:
    if len(slice_ids) < 2:
        return F.lit(0)
    totals = sliced_df.groupBy(_SLICE).agg(agg_expr)
    totals_by_slice = dict(totals.collect())
    with localcontext() as decimal_context:
        decimal_context.prec = 38
        offsets = list(
            accumulate(
                (totals_by_slice[slice_id] or 0 for slice_id in slice_ids), initial=0
            )
        )
    return _lookup_by_slice(dict(zip(slice_ids, offsets)), totals.dtypes[1][1])


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global SQL ``RANK`` as a bigint. With a unique sort key this equals ``ROW_NUMBER``.

    Tied rows share a slice. If many rows can tie, count them per value and apply
    ``with_running_total`` to the counts instead.
    """
    sliced_df, slice_ids = _assign_range_slices(df, order_by)
    local_rank = (
        F.rank().over(Window.partitionBy(_SLICE).orderBy(*order_by)).cast("bigint")
    )
    offset = _compute_slice_offsets(sliced_df, slice_ids, F.count("*"))
    return sliced_df.withColumn(output_col, offset + local_rank).drop(_SLICE)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the non-null column ``value_col``, including the current row.

    ``order_by`` must uniquely identify each row.
    """
    sliced_df, slice_ids = _assign_range_slices(df, order_by)
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = _compute_slice_offsets(sliced_df, slice_ids, F.sum(value_col))
    return sliced_df.withColumn(
        output_col, offset + F.sum(value_col).over(running_window)
    ).drop(_SLICE)


def with_lag(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **lag_cols: str
) -> DataFrame:
    """Add values from the previous row in the same group, specified as ``new_name="column"``.

    Equivalent to ``lag``, but a group can span any number of slices: the last row of each slice is
    copied into the next. ``order_by`` is ascending and must be unique within each group.
    """
    sort_cols = [*group_by, *order_by]
    sliced_df, slice_ids = _assign_range_slices(df, sort_cols)
    sliced_df = sliced_df.withColumn(_CARRIED, F.lit(False))
    if len(slice_ids) > 1:
        next_slice = _lookup_by_slice(dict(zip(slice_ids, slice_ids[1:])), "int")
        last_rows = sliced_df.groupBy(_SLICE).agg(
            F.max_by(F.struct(*df.columns), F.struct(*sort_cols)).alias("last")
        )
        sliced_df = sliced_df.unionByName(
            last_rows.select(
                "last.*", next_slice.alias(_SLICE), F.lit(True).alias(_CARRIED)
            )
        )
    window = Window.partitionBy(_SLICE, *group_by).orderBy(*order_by)
    lag_exprs = {name: F.lag(column).over(window) for name, column in lag_cols.items()}
    return (
        sliced_df.withColumns(lag_exprs).where(~F.col(_CARRIED)).drop(_SLICE, _CARRIED)
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``place``.

    Spark also applies the limit before the shuffle, so a group receives at most ``limit`` rows
    from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)
