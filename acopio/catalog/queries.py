"""Catalog queries that run on a directory of Parquet tables with default parameters.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To keep the output,
call the underlying function with your own directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.catalog import (
    artists,
    drift,
    history,
    insights,
    models,
    pages,
    runs,
    stores,
    tracks,
)
from acopio.sources.outputs import write_table
from acopio.sources.scratch import scratch_folder
from acopio.sources.tables import read_table, read_tables


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.extract_track_entries(_read_responses(spark, data_dir))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.extract_track_listings(_read_responses(spark, data_dir))


def catalog_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pages kept and the stop reason for each search."""
    return pages.compute_page_cutoff(_read_responses(spark, data_dir))


def catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each search into one row per track entry."""
    return _read_entries(spark, data_dir).drop("credits")


def catalog_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each search's distinct tracks by descending popularity."""
    return tracks.with_popularity_rank(_read_listings(spark, data_dir))


def catalog_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and track counts for each run and requested genre."""
    return runs.build_run_report(
        *read_tables(spark, data_dir, "search_runs", "search_pages")
    )


def catalog_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each catalog lags behind its latest request."""
    return runs.compute_catalog_staleness(
        *read_tables(spark, data_dir, "search_runs", "search_pages")
    )


def catalog_resume_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page requests needed to finish incomplete searches."""
    return runs.build_resume_requests(
        *read_tables(spark, data_dir, "search_runs", "search_pages")
    )


def catalog_response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed and malformed responses and return them with their rejection reason."""
    quarantined = runs.quarantine_responses(
        _read_responses(spark, data_dir), scratch_folder(spark, "answers")
    )
    return quarantined.select(
        *pages.RESPONSE_KEY, "reason", F.length("body").alias("body_chars")
    )


def catalog_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each track field per run."""
    return runs.compute_field_completeness(_read_responses(spark, data_dir))


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's JSON paths and types, including those added or removed."""
    return drift.detect_schema_drift(_read_responses(spark, data_dir))


def catalog_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the album and popularity data lost to deduplication."""
    return runs.audit_duplicates(_read_entries(spark, data_dir))


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh and return the stored catalog for each market and genre."""
    return stores.refresh_catalogs(
        _read_responses(spark, data_dir), scratch_folder(spark, "catalogs")
    )


def catalog_track_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert each market's tracks into a stored table and return it."""
    return stores.upsert_tracks(
        _read_responses(spark, data_dir), scratch_folder(spark, "tracks")
    )


def catalog_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the run intervals during which each track was listed in each catalog."""
    return history.record_history(
        _read_responses(spark, data_dir), scratch_folder(spark, "history")
    )


def catalog_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each catalog between consecutive runs."""
    return insights.diff_consecutive_runs(_read_listings(spark, data_dir))


def catalog_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks shared between genres in each market."""
    return insights.compute_genre_overlap(_read_listings(spark, data_dir))


def catalog_market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks listed in other markets but never in the home market."""
    return insights.find_market_gaps(_read_listings(spark, data_dir))


def catalog_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate tracks by title and artists."""
    return insights.find_similar_tracks(_read_entries(spark, data_dir))


def catalog_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table that links each track to its individual artists."""
    credits = artists.get_artist_credits(_read_entries(spark, data_dir))
    return write_table(credits, scratch_folder(spark, "credits"), "artist_credits")


def catalog_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most listed artists for each market and genre."""
    return artists.get_top_artists(_read_listings(spark, data_dir))


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return artists.find_collaboration_groups(_read_entries(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return artists.artist_influence(_read_entries(spark, data_dir))


def track_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's main genre and a prediction from its title, artists, albums and duration."""
    return models.predict_genres(_read_listings(spark, data_dir))


def track_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for every track, including those with no value from the source."""
    return models.predict_popularity(_read_listings(spark, data_dir))
