"""Split a corpus into contiguous, size-balanced shards using a global prefix sum of bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acopio.llm.corpus import document_id, row_struct, text_or_empty
from acopio.sources.outputs import replacing
from acopio.sources.scratch import materialize, scratch_scope
from acopio.sources.tables import local_table


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for every row, without shuffling text.

    A document's size is its UTF-8 byte length plus one; null text counts as empty. Documents are
    ordered by id, nulls first, and the total size is split into ``num_shards`` equal byte ranges.
    Each document is assigned to the range containing its midpoint, so a shard deviates from the
    mean size by at most the largest document in or adjacent to it. A very large document can leave
    a shard empty.

    ``slot`` is the zero-based row index within a shard. Rows with the same id, including
    duplicates, get consecutive positions. Other columns are ignored; empty input returns no rows.
    """
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sharded_df = _assign_shard_slots(
        materialize(_select_with_size(docs, F.struct(checksum).alias("row"))),
        num_shards,
    )
    return sharded_df.select("doc_id", "size", "row.text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, num_shards: int, parent_dir: str, name: str) -> None:
    """Write the documents as Parquet to ``parent_dir/name/shard=N``; see ``assign_shards``.

    Adds a ``slot`` column; existing ``shard`` or ``slot`` columns are replaced. Large shards are
    written by multiple tasks, with rows sorted within each file.
    """
    with scratch_scope(docs.sparkSession), replacing(
        docs.sparkSession, parent_dir, name
    ) as staging_path:
        sharded_df = _assign_shard_slots(
            _select_with_size(docs.drop("shard", "slot"), row_struct()), num_shards
        )
        sorted_df = sharded_df.select("row.*", "shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.partitionBy("shard").parquet(staging_path)


def _select_with_size(docs: DataFrame, payload: Column) -> DataFrame:
    return docs.select(
        payload,
        document_id(),
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.xxhash64(text_or_empty()).alias("tie_break"),
    )


def _assign_shard_slots(sized_df: DataFrame, num_shards: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Spark samples the range boundaries, so materialize the partitions before computing totals.
    ranged_df = sized_df.repartitionByRange("doc_id", "tie_break")
    partitioned_df = materialize(ranged_df.withColumn("part", F.spark_partition_id()))
    offsets_df, total_bytes = _compute_partition_offsets(partitioned_df)

    window = Window.partitionBy("part").orderBy("doc_id", "tie_break")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_df = partitioned_df.join(F.broadcast(offsets_df), "part").withColumns(
        {
            "end": F.col("bytes_before") + F.sum("size").over(running_window),
            "number": F.col("rows_before") + F.row_number().over(window),
        }
    )
    shard = F.expr(
        f"int(CAST(2 * end - size AS decimal(20)) * {num_shards} div {2 * max(total_bytes, 1)}L)"
    )
    sharded_df = cumulative_df.withColumn("shard", shard)
    shard_starts = sharded_df.groupBy("shard").agg(F.min("number").alias("opener"))
    return sharded_df.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.expr("number - opener")
    )


def _compute_partition_offsets(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each shuffle partition's starting byte and row offsets, and the total byte count."""
    totals = partitioned_df.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    offsets, bytes_before, rows_before = [], 0, 0
    for partition_id, size, row_count in sorted(totals):
        offsets.append((partition_id, bytes_before, rows_before))
        bytes_before = bytes_before + size
        rows_before = rows_before + row_count
    schema = "part int, bytes_before bigint, rows_before bigint"
    return local_table(partitioned_df.sparkSession, offsets, schema), bytes_before
