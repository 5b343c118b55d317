"""Transactional Parquet tables that hold the state of incremental and streaming jobs.

A job must update its table and record its input progress atomically, or a restart would lose or
duplicate rows. Data files are therefore immutable. A transaction writes new directories and then
commits one versioned manifest that lists the directories making up each table::

    <root>/manifests/0000000/007.json
    <root>/tables/<table>/<write id>/<partition>=<value>/part-*.parquet

Readers see only what the latest manifest lists. Changes are appended alongside existing rows,
which are compacted only once the changes have grown to match their size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acopio.functions.text import quoted
from acopio.sources import filesystem
from acopio.sources.outputs import NULL_PARTITION_VALUE, limit_listing_parallelism
from acopio.sources.scratch import materialize_with_metrics, scratch_scope
from acopio.sources.tables import local_table

Transform = Callable[[DataFrame], DataFrame]
Folders = set[str]
# Writes per partition, oldest first: each write's id, size in bytes, and sort column min and max.
Writes = dict[str, list[dict]]

# Keeps partition directory names under the usual filesystem limit of 255 bytes.
_MAX_NAME_CHARS = 56
_INITIAL_BUCKETS = 4
_MIN_WRITES_TO_COMPACT = 4


@dataclass(frozen=True)
class StoredTable:
    """A table's name, schema and partitioning.

    ``folders`` maps each partition column, which is not in the schema, to a SQL expression with
    path-safe values: see ``bucket_partition_expr``, ``period_partition_expr`` and
    ``text_partition_expr``. ``combine`` merges any rows of the table into one per key, which makes
    an append an upsert. ``ordered_by`` names the sort column, a non-null integer or string column
    that generally increases over time; see ``Snapshot.near``.
    """

    name: str
    schema: str
    folders: Mapping[str, str] = field(default_factory=dict)
    combine: Transform | None = None
    ordered_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


def bucket_partition_expr(*expressions: str) -> str:
    """Build a hash bucket partition expression. The bucket count grows with the table."""
    return f"pmod(xxhash64({', '.join(expressions)}), {{buckets}})"


def period_partition_expr(time_expr: str) -> str:
    """Build a partition expression that truncates a date or timestamp to the store's period."""
    return f"IF('{{period}}' = 'day', date({time_expr}), trunc(date({time_expr}), '{{period}}'))"


def text_partition_expr(text: str) -> str:
    """Build a partition expression that sanitizes and truncates a string.

    Strings that differ only in special characters share a partition.
    """
    return rf"nullif(left(regexp_replace({text}, r'[^\pL\pN-]', '_'), {_MAX_NAME_CHARS}), '')"


def make_sum_combiner(*keys: str) -> Transform:
    """Return a ``combine`` function that groups by ``keys`` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in keys)
        )

    return sum_by_key


def _read_latest_manifest(spark: SparkSession, folder: str) -> dict:
    """Read the latest manifest, or return an empty one for a new store.

    Manifests are sharded into directories of 1,000 to keep listing cheap.
    """
    for shard in reversed(filesystem.list_names(spark, folder)):
        if names := filesystem.list_names(spark, f"{folder}/{shard}"):
            return json.loads(
                filesystem.read_text(spark, f"{folder}/{shard}/{names[-1]}")
            )
    period = spark.conf.get("spark.acopio.store.period", "month")
    return {
        "version": 0,
        "period": period,
        "properties": {},
        "buckets": {},
        "tables": {},
    }


def _min_max_aggregates(table: StoredTable) -> dict[str, Column]:
    sort_col = F.col(table.ordered_by) if table.ordered_by else F.lit(0)
    return {"low": F.min(sort_col), "high": F.max(sort_col)}


class Snapshot:
    """The tables of a store as of its latest manifest.

    A new store takes its partition period from ``spark.acopio.store.period`` (default: month).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._manifest = _read_latest_manifest(spark, f"{root}/manifests")

    @property
    def version(self) -> int:
        """The number of committed transactions."""
        return self._manifest["version"]

    @property
    def properties(self) -> dict:
        """Small JSON values that are committed with the tables."""
        return self._manifest["properties"]

    def read(self, table: StoredTable, partitions: Folders | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given ``partitions``."""
        return self._scan(table, self._writes_in(table, partitions))

    def locate(self, table: StoredTable, df: DataFrame) -> tuple[DataFrame, Folders]:
        """Materialize ``df`` and return it with the partitions of ``table`` its rows map to."""
        df, metrics = materialize_with_metrics(df, folders=self._folders_of_rows(table))
        return df, set(metrics["folders"])

    def near(self, table: StoredTable, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize ``df`` and return it with the stored rows in its partitions and sort range.

        Writes entirely outside the sort column's min/max range are skipped. For the rest, which
        are sorted, the range filter is pushed down to the scan.
        """
        df, metrics = materialize_with_metrics(
            df, folders=self._folders_of_rows(table), **_min_max_aggregates(table)
        )
        low, high = metrics["low"], metrics["high"]
        overlapping = {
            partition: [
                write
                for write in writes
                if write["low"] <= high and write["high"] >= low
            ]
            for partition, writes in self._writes_in(
                table, set(metrics["folders"])
            ).items()
        }
        stored = self._scan(table, overlapping)
        return df, stored.where(
            F.col(table.ordered_by).between(F.lit(low), F.lit(high))
        )

    def live_paths(self) -> list[str]:
        """List the active data directories. Others under ``tables`` only serve older snapshots."""
        tables = self._manifest["tables"].items()
        return [path for name, writes in tables for path in self._paths(name, writes)]

    def _paths(self, name: str, writes: Writes) -> list[str]:
        table_dir = f"{self.root}/tables/{name}"
        return [
            f"{table_dir}/{write['id']}{part}"
            for part in writes
            for write in writes[part]
        ]

    def _scan(self, table: StoredTable, writes: Writes) -> DataFrame:
        paths = self._paths(table.name, writes)
        if not paths:
            return local_table(self.spark, [], table.schema)
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.schema(table.schema).parquet(*paths)
        return (
            table.combine(df)
            if table.combine and max(map(len, writes.values())) > 1
            else df
        )

    def _writes(self, table: StoredTable) -> Writes:
        return self._manifest["tables"].setdefault(table.name, {})

    def _writes_in(self, table: StoredTable, partitions: Folders | None) -> Writes:
        writes = self._writes(table)
        return {
            part: writes[part]
            for part in writes
            if partitions is None or part in partitions
        }

    def _buckets(self, table: StoredTable) -> int:
        return self._manifest["buckets"].get(table.name, _INITIAL_BUCKETS)

    def _levels(self, table: StoredTable) -> dict[str, Column]:
        params = {"buckets": self._buckets(table), "period": self._manifest["period"]}
        return {
            name: F.expr(template.format(**params))
            for name, template in table.folders.items()
        }

    def _folders_of_rows(self, table: StoredTable) -> Column:
        path_segments = (
            F.concat(
                F.lit(f"/{name}="),
                F.coalesce(value.cast("string"), F.lit(NULL_PARTITION_VALUE)),
            )
            for name, value in self._levels(table).items()
        )
        return F.collect_set(F.concat(F.lit(""), *path_segments))


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Create one with ``transaction``."""

    def append(
        self, table: StoredTable, df: DataFrame, widen: Transform | None = None
    ) -> None:
        """Append rows, which must be unique per key if the table defines ``combine``.

        A partition's latest writes are compacted once enough accumulate and the oldest is no
        larger than the rest combined, so a row is rewritten only when the data around it doubles.
        The bucket count doubles while the average size exceeds ``spark.acopio.store.folderBytes``.
        Tables without ``combine`` are not compacted beyond that size.

        ``widen`` converts ``df`` to the table's schema after the shuffle by partition, for rows
        that are cheaper to shuffle in another form.
        """
        self._write(table, df, widen)
        max_bytes = int(
            self.spark.conf.get("spark.acopio.store.folderBytes", str(2**30))
        )
        writes = self._writes(table)
        avg_bytes = sum(w["bytes"] for part in writes for w in writes[part]) // max(
            len(writes), 1
        )
        if avg_bytes > max_bytes and "{buckets}" in "".join(table.folders.values()):
            self.rebucket(
                table, self._buckets(table) << (avg_bytes // max_bytes).bit_length()
            )
            return
        to_compact = {
            p: _pop_writes_to_compact(writes[p], table, max_bytes) for p in writes
        }
        if any(to_compact.values()):
            self._write(table, self._scan(table, to_compact))

    def rewrite(
        self,
        table: StoredTable,
        transform: Transform,
        partitions: Folders | None = None,
    ) -> None:
        """Overwrite ``partitions`` (default: all) with the result of applying ``transform``."""
        df = transform(self.read(table, partitions))
        for partition in self._writes_in(table, partitions):
            del self._writes(table)[partition]
        self._write(table, df)

    def rebucket(self, table: StoredTable, num_buckets: int) -> None:
        """Rewrite a table with a new bucket count.

        Call this before a large initial load to avoid writing the data twice.
        """
        self._manifest["buckets"][table.name] = num_buckets
        self.rewrite(table, lambda df: df)

    def _write(
        self, table: StoredTable, df: DataFrame, widen: Transform | None = None
    ) -> None:
        """Write ``df`` to a new directory and record it in the pending manifest.

        Rebalancing produces one file per small partition and splits large ones across tasks.
        """
        part_cols = self._levels(table)
        stats = Observation()
        write = {"id": uuid.uuid4().hex}
        df = (
            df.withColumns(part_cols).hint("rebalance", *part_cols) if part_cols else df
        )
        df = (widen(df) if widen else df).select(
            *map(quoted, table.columns), *part_cols
        )
        df = df.observe(
            stats,
            *(agg.alias(name) for name, agg in _min_max_aggregates(table).items()),
        )
        if table.ordered_by:
            df = df.sortWithinPartitions(*part_cols, table.ordered_by)
        (path,) = self._paths(table.name, {"": [write]})
        df.write.partitionBy(*part_cols).parquet(path)
        write |= stats.get
        if write["low"] is not None:
            for part, size in filesystem.folder_sizes(
                self.spark, path, len(part_cols)
            ).items():
                self._writes(table).setdefault(part, []).append(write | {"bytes": size})

    def _commit(self) -> None:
        self._manifest["version"] += 1
        path = "{}/manifests/{:07d}/{:03d}.json".format(
            self.root, *divmod(self.version, 1000)
        )
        filesystem.write_text(self.spark, path, json.dumps(self._manifest))


def _pop_writes_to_compact(
    writes: list[dict], table: StoredTable, max_bytes: int
) -> list[dict]:
    """Remove and return the longest suffix of a partition's writes eligible for compaction."""
    newer_bytes = sum(write["bytes"] for write in writes)
    for start, write in enumerate(writes[: 1 - _MIN_WRITES_TO_COMPACT]):
        newer_bytes -= write["bytes"]
        if write["bytes"] <= newer_bytes and (
            table.combine or write["bytes"] + newer_bytes <= max_bytes
        ):
            to_compact, writes[start:] = writes[start:], []
            return to_compact
    return []


@contextmanager
def transaction(spark: SparkSession, root: str) -> Iterator[Transaction]:
    """Open a transaction on a store.

    Changes become visible only if the block succeeds and no concurrent writer committed first.
    """
    txn = Transaction(spark, root)
    with scratch_scope(spark):
        yield txn
        txn._commit()
