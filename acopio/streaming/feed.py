"""Streaming readers for landing directories, and an exactly-once sink for stores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from acopio.sources.latin1 import decode_lines
from acopio.sources.store import StoredTable, Transaction, transaction
from acopio.sources.tables import SCHEMAS


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of table ``name``."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(landing_dir)
    )


def read_latin1_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines of Latin-1 files from ``landing_dir``. Each micro-batch contains whole files."""
    return decode_lines(_build_stream_reader(spark, files_per_batch).text(landing_dir))


def write_stream_to_store(
    stream: DataFrame,
    store_dir: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` in one transaction per micro-batch.

    The query triggers every ``interval``, such as ``"1 minute"``; without one, it processes the
    available data and stops. Spark may replay the last micro-batch after a restart. The batch id
    is committed atomically with its changes, so a replay is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with transaction(batch_df.sparkSession, store_dir) as store:
            if batch_id > store.properties.get("batch_id", -1):
                process_batch(store, batch_df)
                store.properties["batch_id"] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{store_dir}/checkpoint")
    return writer.trigger(**trigger).foreachBatch(commit_batch).start()


def deduplicate_with_state(
    store: Transaction, seen_keys: StoredTable, df: DataFrame
) -> DataFrame:
    """Return the distinct rows whose key is not yet in ``seen_keys``, and record their keys there.

    The key consists of the columns of ``seen_keys``. There is no watermark, so keys must be kept
    indefinitely. Unlike Spark's streaming state, a table is not tied to the number of partitions
    the stream first ran with.
    """
    df, existing_keys = store.near(seen_keys, df.distinct())
    new_rows = df.join(existing_keys, seen_keys.columns, "left_anti")
    store.append(seen_keys, new_rows)
    return new_rows
