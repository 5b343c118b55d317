"""Incremental export of catalogs for multiple markets to a shared output directory.

Catalogs are partitioned as ``market=<name>/catalog=<name>``. A manifest records the source run and
export request of each catalog, so a request rewrites only the catalogs that have changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acopio.catalog.pages import (
    CATALOG_KEY,
    DEFAULT_GENRES,
    HOME_MARKET,
    SEARCH_KEY,
    read_responses,
)
from acopio.catalog.tracks import TRACK_COLUMNS, get_current_catalogs
from acopio.functions.text import path_key
from acopio.operators.ordering import top_per_group
from acopio.plans.catalog_export import CSV_SCHEMA
from acopio.sources import filesystem
from acopio.sources.delimited import read_csv, write_csv
from acopio.sources.outputs import (
    limit_listing_parallelism,
    publish_all,
    staging_folder,
)
from acopio.sources.scratch import materialize_with_metrics, scratch_folder
from acopio.sources.store import Snapshot, StoredTable, transaction
from acopio.sources.tables import table_path


def _filter_latest_request(entries: DataFrame) -> DataFrame:
    return top_per_group(entries, CATALOG_KEY, [F.desc("request_no")], 1).drop("place")


EXPORTS = StoredTable(
    "exports",
    "country string, genre string, run_id bigint, request_no int, folder string, tracks bigint",
    combine=_filter_latest_request,
)


def export_markets(
    spark: SparkSession,
    responses_path: str,
    output_dir: str,
    markets: Sequence[str] | None = None,
    genres: Sequence[str] | None = DEFAULT_GENRES,
) -> DataFrame:
    """Run one export request and return the manifest entries for the catalogs it wrote.

    ``None`` selects all markets or genres. Catalogs that were not requested, have no tracks, or
    were already exported from the same run are left unchanged. The manifest is committed last,
    so an interrupted request is safe to retry.
    """
    responses = read_responses(spark, responses_path)
    for column, requested_values in zip(CATALOG_KEY, (markets, genres)):
        if requested_values is not None:
            responses = responses.where(F.col(column).isin(list(requested_values)))

    with transaction(spark, f"{output_dir}/manifest") as manifest:
        request_no = F.lit(manifest.version + 1)
        pending_tracks, metrics = materialize_with_metrics(
            get_current_catalogs(responses)
            .join(manifest.read(EXPORTS), SEARCH_KEY, "left_anti")
            .withColumns(
                {"market": _folder_name("country"), "catalog": _folder_name("genre")}
            ),
            tracks=F.count("*"),
        )
        if metrics["tracks"]:
            _publish(pending_tracks, output_dir)
            folder = F.format_string("market=%s/catalog=%s", "market", "catalog").alias(
                "folder"
            )
            entries = pending_tracks.groupBy(*SEARCH_KEY, folder).agg(
                F.count("*").alias("tracks")
            )
            manifest.append(EXPORTS, entries.withColumn("request_no", request_no))
    return manifest.read(EXPORTS).where(F.col("request_no") == request_no)


def _folder_name(column: str) -> Column:
    """Return the value if short and path-safe, else its truncated path key with a hash suffix."""
    hashed = F.concat_ws(
        "~", F.left(path_key(column), F.lit(40)), F.hex(F.xxhash64(column))
    )
    return F.when(
        F.col(column).rlike(r"\A[A-Za-z0-9-]{1,40}\z"), F.col(column)
    ).otherwise(hashed)


def _publish(catalogs: DataFrame, output_dir: str) -> None:
    spark = catalogs.sparkSession
    staging_dir = staging_folder(output_dir)
    partition_cols = ["market", "catalog"]
    sorted_tracks = catalogs.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "place"
    )
    write_csv(
        sorted_tracks.select(*TRACK_COLUMNS, "genre", "country", *partition_cols),
        staging_dir,
        partition_cols,
    )
    for market in filesystem.list_names(spark, staging_dir):
        publish_all(spark, f"{staging_dir}/{market}", f"{output_dir}/{market}")


def read_market_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all exported records with their file position (``place``), run ID and request number."""
    names = filesystem.list_names(spark, output_dir)
    folders = [
        f"{output_dir}/{name}/catalog=*" for name in names if name.startswith("market=")
    ]
    with limit_listing_parallelism(spark):
        records = read_csv(spark, folders, CSV_SCHEMA)
    position = F.row_number().over(
        Window.partitionBy(*CATALOG_KEY).orderBy("read_order")
    )
    ranked = records.withColumn("read_order", F.monotonically_increasing_id()).select(
        *CATALOG_KEY, position.alias("place"), *TRACK_COLUMNS
    )
    entries = Snapshot(spark, f"{output_dir}/manifest").read(EXPORTS)
    join_condition = [
        F.coalesce(ranked[name], F.lit("")) == entries[name] for name in CATALOG_KEY
    ]
    return ranked.join(entries, join_condition).select(
        *(ranked[name] for name in CATALOG_KEY),
        "place",
        path_key(entries["genre"]).alias("file_key"),
        *TRACK_COLUMNS,
        "run_id",
        "request_no",
    )


def catalog_market_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the home market, Mexico, the home market again, then all catalogs; read them back."""
    responses_path = table_path(data_dir, "search_pages")
    output_dir = scratch_folder(spark, "markets")
    for market in (HOME_MARKET, "MX", HOME_MARKET):
        export_markets(spark, responses_path, output_dir, [market])
    export_markets(spark, responses_path, output_dir, markets=None, genres=None)
    return read_market_exports(spark, output_dir)
