"""Artist credits, rankings and collaboration graph analysis.

Names come from each item's artist list. The concatenated ``artist`` string cannot be split
reliably because a name may itself contain a comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.catalog.pages import SEARCH_KEY
from acopio.catalog.tracks import TRACK_KEY
from acopio.operators.graph import symmetrize_edges, connected_components, page_rank
from acopio.operators.ordering import top_per_group
from acopio.sources.scratch import materialize

TOP_ARTISTS = 10


def get_artist_credits(entries: DataFrame) -> DataFrame:
    """Return each track's artists with their credit position and number of matching searches."""
    return (
        entries.selectExpr(
            "*", "posexplode_outer(credits) AS (position, credited_name)"
        )
        .where("credited_name IS NOT NULL")
        .groupBy(*SEARCH_KEY, *TRACK_KEY, "credited_name")
        .agg(F.min("position").alias("position"))
        .groupBy(*TRACK_KEY, "credited_name")
        .agg((F.min("position") + 1).alias("credit_no"), F.count("*").alias("searches"))
    )


def get_top_artists(listings: DataFrame, top_n: int = TOP_ARTISTS) -> DataFrame:
    """Return the top artists by listing count per country and genre, breaking ties by name."""
    group_cols = ["country", "genre"]
    artist_stats = (
        listings.withColumn("artist_name", F.explode(F.array_distinct("credits")))
        .groupBy(*group_cols, "artist_name")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct(F.struct(*TRACK_KEY)).alias("tracks"),
            F.avg("popularity").alias("mean_popularity"),
        )
    )
    return top_per_group(
        artist_stats, group_cols, [F.desc("listings"), "artist_name"], top_n
    ).select(
        *group_cols, "place", "artist_name", "listings", "tracks", "mean_popularity"
    )


def _get_collaboration_pairs(entries: DataFrame) -> DataFrame:
    """Return distinct co-credited artist pairs ``(a, b)`` with ``a <= b``, including self-pairs.

    Pairs are generated within each item's credits. Artist lists are deduplicated before exploding.
    """
    return (
        entries.select(F.sort_array(F.array_distinct("credits")).alias("line_up"))
        .distinct()
        .selectExpr("line_up", "posexplode_outer(line_up) AS (position, a)")
        .selectExpr("a", "explode(slice(line_up, position + 1, size(line_up))) AS b")
        .distinct()
    )


def find_collaboration_groups(entries: DataFrame) -> DataFrame:
    """Return each artist's collaborator count and connected component in the graph."""
    pairs = materialize(_get_collaboration_pairs(entries))
    degrees = (
        symmetrize_edges(pairs).groupBy("a").agg(F.expr("count_if(a != b) AS partners"))
    )
    components = connected_components(pairs.where("a != b"))
    return degrees.join(components, F.col("a") == F.col("node"), "left").selectExpr(
        "a AS artist_name",
        "partners",
        "coalesce(component, a) AS group_name",
        "coalesce(size, 1L) AS group_size",
    )


def artist_influence(entries: DataFrame) -> DataFrame:
    """Compute PageRank on the collaboration graph for artists with at least one collaborator."""
    ranks = page_rank(_get_collaboration_pairs(entries).where("a != b"))
    return ranks.toDF("artist_name", "partners", "influence")
