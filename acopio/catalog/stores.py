"""Persistent tables of current catalogs and track history, updated incrementally from new runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.catalog.pages import CATALOG_KEY
from acopio.catalog.tracks import (
    TRACK_KEY,
    get_current_catalogs,
    of_latest_run,
    extract_track_listings,
)
from acopio.functions.text import path_key
from acopio.operators.increments import DEFAULT_INCREMENTS, load_incrementally
from acopio.session import run_in_parallel
from acopio.sources.store import (
    Snapshot,
    StoredTable,
    Transaction,
    bucket_partition_expr,
    text_partition_expr,
)

LISTING_SCHEMA = "track_name string, artist string, album string, popularity bigint, duration_ms bigint"

CATALOGS = StoredTable(
    "catalogs",
    f"country string, genre string, place int, file_key string, run_id bigint, {LISTING_SCHEMA}",
    {"market": text_partition_expr("country"), "key": text_partition_expr("file_key")},
)
CATALOG_RUNS = StoredTable(
    "catalog_runs", "country string, genre string, run_id bigint", combine=of_latest_run
)


def refresh_catalogs(
    answers: DataFrame, store_dir: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Load runs not yet recorded in the store's ledger and return the stored catalogs.

    A catalog is replaced only by a later run that found tracks, so runs may arrive in any order.
    The check uses a small table of each catalog's current run to avoid scanning catalog partitions.
    """

    def refresh_batch(store: Transaction, batch: DataFrame) -> None:
        stored_runs = store.read(CATALOG_RUNS).withColumnRenamed(
            "run_id", "stored_run_id"
        )
        updates, partitions = store.locate(
            CATALOGS,
            get_current_catalogs(batch)
            .join(stored_runs, CATALOG_KEY, "left")
            .where("stored_run_id IS NULL OR run_id > stored_run_id")
            .withColumn("file_key", path_key("genre"))
            .drop("stored_run_id"),
        )
        newer_runs = updates.where("place = 1").select(*CATALOG_RUNS.columns)

        def replace_catalogs(stored: DataFrame) -> DataFrame:
            return stored.join(newer_runs, CATALOG_KEY, "left_anti").unionByName(
                updates
            )

        run_in_parallel(
            store.spark,
            lambda: store.rewrite(CATALOGS, replace_catalogs, partitions),
            lambda: store.append(CATALOG_RUNS, newer_runs),
        )

    load_incrementally(answers, "run_id", store_dir, refresh_batch, increments)
    return Snapshot(answers.sparkSession, store_dir).read(CATALOGS)


def _merge_track_history(sightings: DataFrame) -> DataFrame:
    """Merge track history rows from different runs into one row per market and track."""
    latest = F.max_by(F.struct("album", "popularity", "duration_ms"), "last_run_id")
    return (
        sightings.groupBy("country", *TRACK_KEY)
        .agg(
            latest.alias("latest"),
            F.max("peak_popularity").alias("peak_popularity"),
            F.min("first_run_id").alias("first_run_id"),
            F.max("last_run_id").alias("last_run_id"),
            F.sum("runs_seen").alias("runs_seen"),
        )
        .select("*", "latest.*")
        .select(*TRACKS.columns)
    )


TRACKS = StoredTable(
    "tracks",
    f"country string, {LISTING_SCHEMA}, peak_popularity bigint, first_run_id bigint, "
    "last_run_id bigint, runs_seen bigint",
    {
        "market": text_partition_expr("country"),
        "bucket": bucket_partition_expr(*TRACK_KEY),
    },
    combine=_merge_track_history,
)


def build_track_history(listings: DataFrame) -> DataFrame:
    """Return latest values, peak popularity, first and last run, and run count per market and track.

    If a run lists a track in several genres, the values come from the genre that sorts first.
    """
    per_run = (
        listings.groupBy("country", *TRACK_KEY, "run_id")
        .agg(
            F.min_by(F.struct("album", "popularity", "duration_ms"), "genre").alias(
                "listed"
            ),
            F.max("popularity").alias("peak_popularity"),
        )
        .selectExpr("*", "listed.*", "run_id AS first_run_id", "run_id AS last_run_id")
        .withColumn("runs_seen", F.lit(1))
    )
    return _merge_track_history(per_run)


def upsert_tracks(
    answers: DataFrame, store_dir: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Upsert tracks from runs not yet recorded in the store's ledger and return the track history."""

    def upsert_batch(store: Transaction, batch: DataFrame) -> None:
        store.append(TRACKS, build_track_history(extract_track_listings(batch)))

    load_incrementally(answers, "run_id", store_dir, upsert_batch, increments)
    return Snapshot(answers.sparkSession, store_dir).read(TRACKS)
