"""Publish outputs so that a failed job never corrupts an earlier result.

Each output is written to a hidden staging folder next to its destination and renamed into place
once complete. The previous version is archived under ``_replaced``, subject to the operator's
retention policy.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from acopio.session import get_parallelism, default_settings
from acopio.sources import filesystem

# Spark's placeholder for null values in partition folder names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_publish_lock = threading.RLock()


class Output(NamedTuple):
    """Metadata for an output published by a job."""

    name: str
    path: str
    row_count: int


def _unique_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def staging_folder(parent: str) -> str:
    """Return a unique hidden path under ``parent``, so that renames stay on one filesystem."""
    return f"{parent}/_staging/{_unique_name()}"


def archive_output(spark: SparkSession, parent: str, name: str) -> None:
    """Archive ``parent/name`` under ``parent/_replaced`` if it exists."""
    if filesystem.exists(spark, f"{parent}/{name}"):
        filesystem.move(
            spark, f"{parent}/{name}", f"{parent}/_replaced/{_unique_name()}/{name}"
        )


def publish_all(spark: SparkSession, staging_path: str, parent: str) -> None:
    """Publish each completed folder in ``staging_path`` under the same name in ``parent``.

    A single rename to ``_ready`` commits all outputs. If the job stops before all are in place, the
    next job to publish there or call ``finish_publishing`` moves the rest.
    """
    with _publish_lock:
        finish_publishing(spark, parent)
        filesystem.move(spark, staging_path, f"{parent}/_ready")
        finish_publishing(spark, parent)


def finish_publishing(spark: SparkSession, parent: str) -> None:
    """Move any pending outputs in ``parent/_ready`` into place, archiving previous versions."""
    ready_path = f"{parent}/_ready"
    with _publish_lock:
        if filesystem.exists(spark, ready_path):
            archive_path = f"{parent}/_replaced/{_unique_name()}"
            for name in filesystem.move_without_overwrite(spark, ready_path, parent):
                filesystem.move(spark, f"{parent}/{name}", f"{archive_path}/{name}")
                filesystem.move(spark, f"{ready_path}/{name}", f"{parent}/{name}")
            filesystem.move(spark, ready_path, staging_folder(parent))


def publish(spark: SparkSession, source_path: str, parent: str, name: str) -> str:
    """Publish the completed folder ``source_path`` as ``parent/name`` and return the new path."""
    with replacing(spark, parent, name) as staging_path:
        filesystem.move(spark, source_path, staging_path)
    return f"{parent}/{name}"


@contextmanager
def replacing_together(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging folder and publish all outputs in it if the block succeeds."""
    finish_publishing(spark, parent)
    staging_path = staging_folder(parent)
    yield staging_path
    publish_all(spark, staging_path, parent)


@contextmanager
def replacing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging path and publish it as ``parent/name`` if the block succeeds."""
    with replacing_together(spark, parent) as staging_path:
        yield f"{staging_path}/{name}"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core instead of one per folder."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(spark, {key: str(get_parallelism(spark))})


def write_table(
    df: DataFrame, parent: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as the Parquet table ``parent/name`` and return a DataFrame that reads it.

    Rebalancing writes each small partition as one file and splits large ones across tasks.
    """
    spark = df.sparkSession
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    with replacing(spark, parent, name) as staging_path:
        output_df.write.partitionBy(*partition_by).parquet(staging_path)
    with limit_listing_parallelism(spark):
        return spark.read.schema(df.schema).parquet(f"{parent}/{name}")
