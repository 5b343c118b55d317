"""Catalog export job: convert one market's raw API responses to a ranked track CSV per genre."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acopio.catalog.pages import (
    DEFAULT_GENRES,
    HOME_MARKET,
    TRACK_LIMIT,
    read_responses,
)
from acopio.catalog.stores import LISTING_SCHEMA
from acopio.catalog.tracks import TRACK_COLUMNS, get_current_catalogs
from acopio.functions.text import path_key
from acopio.session import get_parallelism
from acopio.sources.delimited import read_csv, write_csv
from acopio.sources.outputs import Output, publish, staging_folder
from acopio.sources.scratch import scratch_folder, scratch_scope
from acopio.sources.tables import table_path

log = logging.getLogger(__name__)

CSV_SCHEMA = f"{LISTING_SCHEMA}, genre string, country string"


def export_catalogs(
    spark: SparkSession,
    responses_path: str,
    output_dir: str,
    country: str = HOME_MARKET,
    genres: Sequence[str] | None = None,
    track_limit: int = TRACK_LIMIT,
    answers_format: str = "parquet",
) -> list[Output]:
    """Write each genre's latest tracks, most popular first, to ``<output_dir>/<country>/<genre>``.

    Uses the default genres if ``genres`` is empty or ``None``. A genre with no tracks is logged and
    keeps its previous output. Directory names are sanitized to letters, numbers, ``_`` and ``-``;
    genres whose sanitized names collide are written consecutively to the same directory.
    """
    requested_genres = list(dict.fromkeys(genres or DEFAULT_GENRES))
    if "" in requested_genres:
        raise ValueError("a genre needs a name")
    if not country.isalnum():
        raise ValueError(f"{country!r} is not a market code")
    responses = read_responses(spark, responses_path, answers_format).where(
        (F.col("country") == country) & F.col("genre").isin(requested_genres)
    )
    market_dir = f"{output_dir}/{country}"
    staging_dir = staging_folder(market_dir)
    with scratch_scope(spark):
        catalogs = get_current_catalogs(responses, track_limit).withColumn(
            "file_key", path_key("genre")
        )
        genre_counts = catalogs.groupBy("genre", "file_key").count().collect()
        sorted_tracks = (
            catalogs.repartition(get_parallelism(spark), "file_key")
            .sortWithinPartitions("file_key", "genre", "place")
            .select(*TRACK_COLUMNS, "genre", "country", "file_key")
        )
        write_csv(sorted_tracks, staging_dir, ["file_key"])

    for genre in sorted(set(requested_genres) - {row.genre for row in genre_counts}):
        log.warning(
            "no tracks for genre %r in market %s; its output is unchanged",
            genre,
            country,
        )
    tracks_per_key = Counter()
    for _, key, count in genre_counts:
        tracks_per_key[key] += count
    outputs = []
    for key, count in sorted(tracks_per_key.items()):
        path = publish(spark, f"{staging_dir}/file_key={key}", market_dir, key)
        log.info("wrote %d tracks to %s", count, path)
        outputs.append(Output(key, path, count))
    return outputs


def read_catalogs(spark: SparkSession, outputs: Sequence[Output]) -> DataFrame:
    """Read exported records, adding ``file_key`` (directory) and ``place`` (position per genre)."""
    records = read_csv(spark, [output.path for output in outputs], CSV_SCHEMA)
    file_key = F.url_decode(
        F.regexp_extract("_metadata.file_path", "([^/]*)/[^/]*$", 1)
    )
    position = F.row_number().over(
        Window.partitionBy("file_key", "genre").orderBy("read_order")
    )
    return records.withColumns(
        {"file_key": file_key, "read_order": F.monotonically_increasing_id()}
    ).select("file_key", position.alias("place"), *records.columns)


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the home market's default genres to a scratch directory and read them back."""
    responses_path = table_path(data_dir, "search_pages")
    outputs = export_catalogs(spark, responses_path, scratch_folder(spark, "catalog"))
    return read_catalogs(spark, outputs)
