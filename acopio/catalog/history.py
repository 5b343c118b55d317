"""Maintain the history of when each track was listed in each catalog.

A catalog's *editions* are its searches that have listings, ordered by run. A *listing interval*
is a maximal sequence of consecutive editions that list a track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.catalog.pages import CATALOG_KEY, SEARCH_KEY
from acopio.catalog.tracks import (
    TRACK_KEY,
    extract_track_listings,
    with_popularity_rank,
)
from acopio.operators.increments import DEFAULT_INCREMENTS, load_incrementally
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import with_rank
from acopio.sources.scratch import materialize
from acopio.sources.store import Snapshot, StoredTable, Transaction, text_partition_expr

_LISTING_KEY_SCHEMA = "country string, genre string, track_name string, artist string"

LISTINGS = StoredTable(
    "listings",
    f"{_LISTING_KEY_SCHEMA}, run_id bigint, place int",
    {"market": text_partition_expr("country")},
)
LISTING_INTERVALS = StoredTable(
    "stays",
    f"{_LISTING_KEY_SCHEMA}, from_run_id bigint, until_run_id bigint, editions bigint, best_place int, "
    "last_run_id bigint",
    {"market": text_partition_expr("country"), "open": "until_run_id IS NULL"},
)


def record_history(
    answers: DataFrame, store_dir: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Load runs not yet recorded in the store's ledger and return all listing intervals.

    ``until_run_id`` is the first later edition without the track, or null for an open interval.
    Newer runs extend or close open intervals and leave closed ones unchanged. If an edition
    arrives out of order, its catalog's history is rebuilt from the stored listings.
    """
    load_incrementally(answers, "run_id", store_dir, _add_runs, increments)
    return (
        Snapshot(answers.sparkSession, store_dir)
        .read(LISTING_INTERVALS)
        .drop("last_run_id")
    )


def get_tracks_as_of(intervals: DataFrame, run_id: int) -> DataFrame:
    """Return the tracks in each catalog as of ``run_id``, inclusive."""
    not_ended = F.col("until_run_id").isNull() | (F.col("until_run_id") > run_id)
    return intervals.where((F.col("from_run_id") <= run_id) & not_ended).select(
        *CATALOG_KEY, *TRACK_KEY
    )


def _add_runs(store: Transaction, runs: DataFrame) -> None:
    new_listings, market_partitions = store.locate(
        LISTINGS,
        with_popularity_rank(extract_track_listings(runs)).select(*LISTINGS.columns),
    )
    open_partitions = {f"{market}/open=true" for market in market_partitions}
    open_intervals = store.read(LISTING_INTERVALS, open_partitions)
    earliest_runs = new_listings.groupBy(*CATALOG_KEY).agg(
        F.min("run_id").alias("earliest")
    )
    late_catalogs = earliest_runs.join(open_intervals, CATALOG_KEY).where(
        "earliest < last_run_id"
    )
    late_catalogs, rebuild_partitions = store.locate(
        LISTINGS, late_catalogs.select(*CATALOG_KEY).distinct()
    )

    def exclude_late_catalogs(df: DataFrame) -> DataFrame:
        return lookup_join(df, late_catalogs, CATALOG_KEY, "left_anti")

    replayed_listings = lookup_join(
        store.read(LISTINGS, rebuild_partitions),
        late_catalogs,
        CATALOG_KEY,
        "left_semi",
    )
    single_editions = replayed_listings.unionByName(new_listings).selectExpr(
        *SEARCH_KEY,
        *TRACK_KEY,
        "run_id AS from_run_id",
        "1L AS editions",
        "place AS best_place",
    )
    ongoing = (
        exclude_late_catalogs(open_intervals)
        .withColumnRenamed("last_run_id", "run_id")
        .drop("until_run_id")
    )
    intervals = _merge_intervals(ongoing.unionByName(single_editions))
    store.rewrite(
        LISTING_INTERVALS,
        lambda stored: exclude_late_catalogs(
            stored.where("until_run_id IS NOT NULL")
        ).unionByName(intervals),
        open_partitions | {f"{market}/open=false" for market in rebuild_partitions},
    )
    store.append(LISTINGS, new_listings)


def _merge_intervals(segments: DataFrame) -> DataFrame:
    """Merge consecutive interval segments, each identified by the ``run_id`` of its last edition.

    Uses gaps-and-islands: within an interval, the edition's rank and the track's segment rank
    increase together, so their difference identifies the interval. Both ranks are computed over
    range partitions, so a long history does not cause skew.
    """
    segments = materialize(segments)
    editions = materialize(
        with_rank(
            segments.select(*SEARCH_KEY).distinct(), [*CATALOG_KEY, "run_id"], "nth"
        )
    )
    ranked = with_rank(
        lookup_join(segments, editions, SEARCH_KEY),
        [*CATALOG_KEY, *TRACK_KEY, "run_id"],
        "part_no",
    )
    next_editions = editions.selectExpr(
        *CATALOG_KEY, "nth - 1 AS nth", "run_id AS until_run_id"
    )
    return (
        ranked.groupBy(*CATALOG_KEY, *TRACK_KEY, F.expr("nth - part_no"))
        .agg(
            F.min("from_run_id").alias("from_run_id"),
            F.sum("editions").alias("editions"),
            F.min("best_place").alias("best_place"),
            F.max("run_id").alias("last_run_id"),
            F.max("nth").alias("nth"),
        )
        .join(next_editions, [*CATALOG_KEY, "nth"], "left")
        .select(*LISTING_INTERVALS.columns)
    )
