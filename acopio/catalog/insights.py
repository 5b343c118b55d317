"""Compare catalogs across runs, genres and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.catalog.pages import HOME_MARKET, SEARCH_KEY
from acopio.catalog.tracks import TRACK_KEY, with_popularity_rank
from acopio.operators.ordering import with_lag
from acopio.operators.similarity import find_similar_pairs
from acopio.sources.scratch import materialize


def diff_consecutive_runs(listings: DataFrame) -> DataFrame:
    """Return tracks that ``entered``, ``left`` or moved ``up`` or ``down`` since the previous search.

    Each search has few listings, so they are collected into one row. The previous search for the
    same market and genre can then be read with a lag instead of a join.
    """
    charts = materialize(
        with_popularity_rank(listings)
        .groupBy(*SEARCH_KEY)
        .agg(F.collect_list(F.struct(*TRACK_KEY, "place")).alias("chart"))
    )
    chart_pairs = with_lag(
        charts,
        ["country", "genre"],
        ["run_id"],
        previous_run_id="run_id",
        previous_chart="chart",
    ).where("previous_run_id IS NOT NULL")
    movement_sql = """CASE WHEN old_place IS NULL THEN 'entered' WHEN new_place IS NULL THEN 'left'
                       WHEN new_place < old_place THEN 'up' ELSE 'down' END"""
    unpivot_sql = "stack(2, true, chart, false, previous_chart) AS (is_new, tracks)"
    return (
        chart_pairs.selectExpr(*SEARCH_KEY, "previous_run_id", unpivot_sql)
        .select(*SEARCH_KEY, "previous_run_id", "is_new", F.inline("tracks"))
        .groupBy(*SEARCH_KEY, *TRACK_KEY, "previous_run_id")
        .agg(
            F.expr("max(IF(is_new, NULL, place)) AS old_place"),
            F.expr("max(IF(is_new, place, NULL)) AS new_place"),
        )
        .where("old_place IS DISTINCT FROM new_place")
        .withColumn("movement", F.expr(movement_sql))
    )


def compute_genre_overlap(listings: DataFrame) -> DataFrame:
    """Return the shared track count and Jaccard index of each overlapping genre pair per market.

    Tracks are pre-aggregated by genre set. Pairs are generated only from those few sets, so every
    generated pair appears in the result.
    """
    genre_sets = materialize(
        listings.groupBy("country", *TRACK_KEY)
        .agg(F.sort_array(F.collect_set("genre")).alias("genres"))
        .groupBy("country", "genres")
        .agg(F.count("*").alias("tracks"))
    ).selectExpr("*", "posexplode(genres) AS (position, genre_a)")
    genre_sizes = genre_sets.groupBy("country", "genre_a").agg(
        F.sum("tracks").alias("tracks_a")
    )
    return (
        genre_sets.selectExpr("*", "slice(genres, position + 2, size(genres)) AS later")
        .withColumn("genre_b", F.explode("later"))
        .groupBy("country", "genre_a", "genre_b")
        .agg(F.sum("tracks").alias("shared_tracks"))
        .join(genre_sizes, ["country", "genre_a"])
        .join(
            genre_sizes.toDF("country", "genre_b", "tracks_b"), ["country", "genre_b"]
        )
        .selectExpr(
            "country",
            "genre_a",
            "genre_b",
            "tracks_a",
            "tracks_b",
            "shared_tracks",
            "shared_tracks / (tracks_a + tracks_b - shared_tracks) AS jaccard",
        )
    )


def find_market_gaps(listings: DataFrame, home_market: str = HOME_MARKET) -> DataFrame:
    """Return tracks listed in other markets but never in ``home_market``."""
    return (
        listings.groupBy(*TRACK_KEY)
        .agg(
            F.count_distinct("country").alias("markets"),
            F.count("*").alias("listings"),
            F.max("popularity").alias("peak_popularity"),
            F.max("run_id").alias("last_run_id"),
            F.bool_or(F.col("country") == home_market).alias("at_home"),
        )
        .where("NOT at_home")
        .drop("at_home")
    )


def find_similar_tracks(entries: DataFrame) -> DataFrame:
    """Return track pairs whose lowercased title and artists share at least 80% of their trigrams.

    These near-duplicates are the spelling variants, alternate versions and reordered credits that
    exact deduplication misses.
    """
    tracks = (
        entries.select(*TRACK_KEY).distinct().where("track_name != '' AND artist != ''")
    )
    texts = tracks.select(
        F.struct(*TRACK_KEY).alias("item"),
        F.lower(F.concat_ws(" ", *TRACK_KEY)).alias("text"),
    )
    return find_similar_pairs(texts).selectExpr(
        *(
            f"{side}.{name} AS {name}_{side}"
            for side in ("a", "b")
            for name in TRACK_KEY
        ),
        "similarity",
    )
