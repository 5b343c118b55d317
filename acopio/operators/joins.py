"""Many-to-one joins that handle key skew in the fact table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acopio.operators.sizing import broadcast_limit, fits_broadcast

_SALT = "_salt"
_SLOTS_PER_PARTITION = 16
_BYTES_PER_BLOOM_WORD = 32


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with one or a few rows per join key.

    Broadcasts the dimension if it passes the size check, which avoids shuffling the facts.
    Otherwise falls back to ``salted_join``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The size check and hot key
    detection each add a scan of their input, so pass tables that are cheap to read. If ``facts`` is
    expensive, pass a cheaper table with the same key distribution as ``skew_of``.
    """
    if fits_broadcast(dimension):
        return facts.join(
            F.broadcast(dimension), on if isinstance(on, str) else list(on), how
        )
    return salted_join(facts, dimension, on, how, skew_of)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Join like ``lookup_join``, for a dimension that is large or grows with the fact table.

    Both sides are shuffled. Hot keys are salted across several tasks, and only dimension rows that
    share a hash slot with those keys are replicated. Rows with the same key and input partition get
    the same salt, unless ``deal_by`` lists columns that distinguish them.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    num_buckets = _salt_buckets_per_key(
        facts if skew_of is None else skew_of, join_keys
    )
    if num_buckets is None:
        return facts.join(dimension.hint("merge"), join_keys, how)
    # Unlike a random salt, the partition id is stable across task retries.
    salt_source = (
        F.hash(F.spark_partition_id(), *deal_by) if deal_by else F.spark_partition_id()
    )
    salted_df = facts.withColumn(_SALT, F.pmod(salt_source, num_buckets))
    replicated_df = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, _SALT], how).drop(
        _SALT
    )


def sparse_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, for a wide fact table with few matching rows.

    If the dimension is too large to broadcast, only fact rows that pass a Bloom filter of its keys
    are shuffled. For ``left`` and ``left_anti`` joins, a second scan adds the remaining rows.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    flagged_df = with_bloom_filter_flag(facts, dimension.select(join_keys), "_hit")
    joined_df = salted_join(
        flagged_df.where("_hit").drop("_hit"), dimension, join_keys, how, skew_of
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        flagged_df.where("NOT _hit").drop("_hit"), allowMissingColumns=True
    )


def with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, output_col: str, words: int | None = None
) -> DataFrame:
    """Flag rows whose key may be in ``keys_df``, with false positives but no false negatives.

    The Bloom filter is broadcast as a bitmap of at most ``words`` longs regardless of the key
    count, sized to the broadcast limit by default. A fuller bitmap only adds false positives.
    """
    num_bits = 64 * (
        words or max(1, broadcast_limit(df.sparkSession) // _BYTES_PER_BLOOM_WORD)
    )
    bit_index_sql = f"pmod(xxhash64({', '.join(keys_df.columns)}), {num_bits}L)"
    word_index = F.expr(f"{bit_index_sql} DIV 64")
    bit_mask_sql = f"shiftleft(1L, int({bit_index_sql} % 64))"
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_mask_sql}) AS _bits")
    )
    return (
        df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .withColumn(output_col, F.expr(f"coalesce(_bits & {bit_mask_sql}, 0) != 0"))
        .drop("_word", "_bits")
    )


def _salt_buckets_per_key(facts: DataFrame, join_keys: list[str]) -> Column | None:
    """Return how many salt buckets each key needs to fit a partition, or None if no key is hot.

    Keys are counted by hash slot, so the histogram's size depends on the number of shuffle
    partitions and not on the data.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(
        F.xxhash64(*join_keys), F.lit(num_partitions * _SLOTS_PER_PARTITION)
    ).cast("int")
    counts = dict(facts.groupBy(slot).count().collect())
    rows_per_bucket = sum(counts.values()) / num_partitions / 2
    hot_slot_buckets = {
        slot_id: math.ceil(n / rows_per_bucket)
        for slot_id, n in counts.items()
        if n > rows_per_bucket
    }
    if not hot_slot_buckets:
        return None
    buckets_csv = ",".join(
        str(hot_slot_buckets.get(slot_id, 1))
        for slot_id in range(num_partitions * _SLOTS_PER_PARTITION)
    )
    return F.get(F.split(F.lit(buckets_csv), ",").cast("array<int>"), slot)
