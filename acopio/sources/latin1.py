"""Read and write Latin-1 text files of any size in parallel.

Spark's text source passes each line's bytes through without decoding them, so lines are decoded
and encoded explicitly here.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acopio.functions.text import latin1_line
from acopio.operators.joins import lookup_join
from acopio.session import get_parallelism, default_settings
from acopio.sources.filesystem import file_size, list_files
from acopio.sources.outputs import limit_listing_parallelism
from acopio.sources.scratch import materialize

log = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"
# Parsing lines into hundreds of fields costs far more per byte than reading them, so large files
# need smaller splits than the default, and small files are relatively cheap to open.
_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.files.openCostInBytes": "128k",
}
# Otherwise Spark looks for streaming sink metadata under a glob and logs a long warning if absent.
_IGNORE_SINK_METADATA_SETTINGS = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


def deterministic_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small input splits with the same boundaries in every scan.

    If unset, ``minPartitionNum`` varies with the active executors, which shifts split boundaries.
    """
    min_partition_settings = {
        "spark.sql.files.minPartitionNum": str(get_parallelism(spark))
    }
    return default_settings(spark, _SPLIT_SETTINGS | min_partition_settings)


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Apply ``deterministic_splits``, tuned for tasks that sort their input in memory.

    There are at least two splits per core, and none exceeds the advisory shuffle partition size.
    Small files are packed more tightly so that the smaller splits do not inflate the task count.
    """
    key = "spark.sql.files.maxPartitionBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    packing_settings = {
        "spark.sql.files.minPartitionNum": str(2 * get_parallelism(spark)),
        "spark.sql.files.openCostInBytes": "16k",
    }
    with default_settings(spark, packing_settings), deterministic_splits(spark):
        original_size = spark.conf.get(key)
        spark.conf.set(key, min(original_size, advisory_size, key=parse_bytes))
        try:
            yield
        finally:
            spark.conf.set(key, original_size)


def decode_lines(text_source: DataFrame) -> DataFrame:
    """Decode a batch or streaming text source into ``(path, split, line_text)``.

    Lines end in LF or CRLF. ``split`` is the starting byte offset of the line's input split.
    """
    return text_source.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.decode(F.col("value").cast("binary"), ENCODING).alias("line_text"),
    )


def _with_scan_position(lines: DataFrame) -> DataFrame:
    """Add the scan position as ``place`` if missing; materialized lines already have it."""
    if "place" in lines.columns:
        return lines
    return lines.withColumn("place", F.monotonically_increasing_id())


def store_lines(lines: DataFrame) -> DataFrame:
    """Materialize ``decode_lines`` output so that ``number_lines`` does not rescan the files."""
    return materialize(_with_scan_position(lines))


def count_splits(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Materialize ``lines``, ``last_line_no`` and ``line_count`` for each input split.

    The input is ``decode_lines`` output. ``line_count`` is the total for the whole file. Pass
    ``aggregates`` to compute more per-split values in the same scan; ``place`` gives line order.
    """
    file_window = Window.partitionBy("path")
    running_count = F.sum("lines").over(file_window.orderBy("split"))
    return materialize(
        _with_scan_position(lines)
        .groupBy("path", "split")
        .agg(
            F.max("place").alias("last_place"), F.count("*").alias("lines"), *aggregates
        )
        .withColumns(
            {
                "last_line_no": running_count,
                "line_count": F.sum("lines").over(file_window),
            }
        )
    )


def number_lines(lines: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Add ``line_no`` and the file's ``line_count`` to unmodified ``decode_lines`` output.

    This avoids sorting lines or processing a whole file in one task. The first scan counts the
    lines per split. A line's number is its position in its split plus the line count of earlier
    splits. The job fails unless both scans use the same split boundaries, as they do within
    ``deterministic_splits``. Pass ``splits`` to reuse an existing ``count_splits`` result.
    """
    indexed_lines = _with_scan_position(lines)
    splits = (count_splits(lines) if splits is None else splits).select(
        "path", "split", "last_place", "lines", "last_line_no", "line_count"
    )
    line_no = """CASE WHEN place BETWEEN last_place - lines + 1 AND last_place
                      THEN last_line_no - (last_place - place)
                      ELSE raise_error('read differently the second time: ' || path) END"""
    return lookup_join(
        indexed_lines, splits, ["path", "split"], "left", skew_of=splits
    ).selectExpr(
        "path",
        f"{line_no} AS line_no",
        "coalesce(line_count, 0) AS line_count",
        "line_text",
    )


def read_lines(
    spark: SparkSession, paths: str | list[str], numbered: bool = True
) -> DataFrame:
    """Recursively read files, globs or folders as ``(path, line_no, line_count, line_text)``.

    Spark skips files whose names begin with ``_`` or ``.``; a warning is logged for each non-empty
    one. If ``numbered`` is false, return the ``decode_lines`` output for the caller to number.
    """
    for file in list_files(spark, paths):
        if file.hidden and file_size(spark, file.path):
            log.warning(
                "%s is hidden from Spark and was not read; rename it", file.path
            )
    with limit_listing_parallelism(spark), default_settings(
        spark, _IGNORE_SINK_METADATA_SETTINGS
    ):
        source = spark.read.text(paths, recursiveFileLookup=True)
    lines = decode_lines(source)
    return number_lines(lines) if numbered else lines


def write_lines(
    lines: DataFrame, path: str, partition_by: Sequence[str], order_by: str
) -> None:
    """Write LF-terminated ``line_text`` sorted by ``order_by``, one file per partition value."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = F.encode(latin1_line(F.col("line_text")), ENCODING).cast("string")
    (
        lines.select(*partition_by, order_by, encoded.alias("value"))
        .repartition(num_partitions, *partition_by)
        .sortWithinPartitions(*partition_by, order_by)
        .drop(order_by)
        .write.partitionBy(*partition_by)
        .text(path)
    )
