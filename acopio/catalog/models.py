"""Predict a track's genre and popularity from its metadata.

Model parameters are counts per artist, album or word. They grow with the catalog, so they are kept
as DataFrames and applied with joins. Tracks whose title length is a multiple of 5 are ``held_out``
of training for evaluation; all tracks are scored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.catalog.tracks import TRACK_KEY
from acopio.operators.joins import lookup_join
from acopio.sources.scratch import materialize, materialize_with_metrics

_HOLDOUT_EXPR = "length(track_name) % 5 = 0 AS held_out"
_HAS_NAME_AND_ARTIST = "track_name != '' AND artist != ''"

# Maps each feature type of the genre model to a SQL expression for its array of string values.
_FEATURES = {
    "lead": "slice(credits, 1, 1)",
    "artist": "credits",
    "album": "array(album)",
    "duration": "array(string(duration_ms DIV 20000))",
    "word": r"split(lower(track_name), r'[^\p{L}\p{N}]+')",
}
_FIXED_POINT_SCALE = 10**6


def predict_genres(listings: DataFrame) -> DataFrame:
    """Return each track's ``main_genre`` (its most frequent genre) and ``predicted_genre``.

    The features are the lead artist, all credited artists, every album and duration bucket the
    track is listed with, and the words in its title. Each feature votes for genres in proportion
    to the other training tracks that share it. The weight of each feature type is fitted on the
    training set. Tracks with no known features fall back to the most common genre.
    """
    versions = materialize(
        listings.where(_HAS_NAME_AND_ARTIST)
        .groupBy(*TRACK_KEY, "genre", "credits", "album", "duration_ms")
        .count()
    )
    tracks = materialize(
        versions.groupBy(*TRACK_KEY, "genre")
        .agg(F.sum("count").alias("n"))
        .groupBy(*TRACK_KEY)
        .agg(F.expr("min(struct(-n, genre)).genre AS main_genre"))
        .selectExpr("monotonically_increasing_id() AS id", "*", _HOLDOUT_EXPR)
    )
    votes = materialize(
        _compute_feature_votes(lookup_join(versions, tracks, TRACK_KEY))
    )
    score = sum(
        F.col(feature) * weight
        for feature, weight in zip(_FEATURES, _fit_weights(votes))
    )
    top_genres = votes.groupBy("id").agg(
        F.min_by("genre", F.struct(-score, "genre")).alias("winner")
    )
    fallback_genre = (
        tracks.where("NOT held_out").agg(F.mode("main_genre", True)).first()[0]
    )
    prediction = F.coalesce("winner", F.lit(fallback_genre)).alias("predicted_genre")
    return tracks.join(top_genres, "id", "left").select(
        *TRACK_KEY, "held_out", "main_genre", prediction
    )


def _compute_feature_votes(versions: DataFrame) -> DataFrame:
    """Return the mean vote share per track and genre, with one column per feature type.

    Shares are summed as fixed-point integers so that summation order cannot affect ties.
    """
    track_cols = ["id", "held_out", "main_genre"]
    features_sql = ", ".join(
        f"struct('{feature}' AS kind, {sql} AS texts)"
        for feature, sql in _FEATURES.items()
    )
    features = materialize(
        versions.selectExpr(*track_cols, f"inline(array({features_sql}))")
        .withColumn("text", F.explode("texts"))
        .where("text != ''")
        .selectExpr(*track_cols, "kind", "xxhash64(kind, text) AS clue")
        .distinct()
    )
    genre_counts = materialize(
        features.where("NOT held_out")
        .groupBy("clue", F.col("main_genre").alias("genre"))
        .agg(F.count("*").alias("in_genre"))
        .withColumn("in_all", F.sum("in_genre").over(Window.partitionBy("clue")))
    )
    feature_counts = materialize(
        features.groupBy("id", "kind").agg(F.count("*").alias("of_kind"))
    )
    self_count_sql = "int(NOT held_out)"
    share_sql = f"(in_genre - IF(genre = main_genre, {self_count_sql}, 0)) / (in_all - {self_count_sql} + 1)"
    return (
        lookup_join(
            lookup_join(features, feature_counts, ["id", "kind"]),
            genre_counts,
            "clue",
            skew_of=features,
        )
        .withColumn(
            "vote", F.expr(f"ceil({_FIXED_POINT_SCALE} * {share_sql} / of_kind)")
        )
        .where("vote > 0")
        .groupBy(*track_cols, "genre")
        .agg(
            *(
                F.expr(f"sum(IF(kind = '{k}', vote, 0)) / {_FIXED_POINT_SCALE} AS {k}")
                for k in _FEATURES
            )
        )
    )


def _fit_weights(votes: DataFrame) -> list[float]:
    """Fit feature weights by least squares, lightly regularized towards equal weights.

    The regression target is whether the candidate genre is the track's main genre.
    """
    columns = [*_FEATURES, "double(genre = main_genre)"]
    products = (
        f"coalesce(sum({feature} * {column}), 0)"
        for feature in _FEATURES
        for column in columns
    )
    sums = np.reshape(
        votes.where("NOT held_out").selectExpr(*products).first(), (len(_FEATURES), -1)
    )
    weights = np.linalg.solve(
        sums[:, :-1] + np.eye(len(_FEATURES)), sums[:, -1] + 1 / len(_FEATURES)
    )
    return weights.round(4).tolist()


def predict_popularity(listings: DataFrame) -> DataFrame:
    """Return each track's ``known_popularity`` (the mean of its positive values) and a prediction.

    Uses hierarchical shrinkage: the estimate starts at the global training mean and moves towards
    the genre mean and then the lead artist mean, giving more weight to groups with more training
    tracks. Group means are leave-one-out, so training tracks are scored like any other.
    """
    tracks, metrics = materialize_with_metrics(
        listings.where(_HAS_NAME_AND_ARTIST)
        .withColumn("stated", F.expr("IF(popularity > 0, popularity, NULL)"))
        .groupBy(*TRACK_KEY, "genre")
        .agg(
            F.count("*").alias("n"),
            F.sum("stated").alias("total"),
            F.count("stated").alias("stated"),
            F.expr("min(credits[0]) AS lead"),
        )
        .groupBy(*TRACK_KEY)
        .agg(
            F.expr("min(struct(-n, genre)).genre AS genre"),
            F.min("lead").alias("lead"),
            F.expr("try_divide(sum(total), sum(stated)) AS known_popularity"),
        )
        .selectExpr("*", _HOLDOUT_EXPR)
        .withColumn("label", F.expr("IF(held_out, NULL, known_popularity)")),
        mean=F.avg("label"),
    )
    estimates = tracks.withColumn("estimate", F.lit(metrics["mean"] or 50.0))
    for group_col, prior_weight in (("genre", 20.0), ("lead", 0.4)):
        group_stats = tracks.groupBy(group_col).agg(
            F.expr("coalesce(sum(label), 0) AS total"), F.count("label").alias("n")
        )
        smoothed_mean_sql = (
            f"(total - coalesce(label, 0) + {prior_weight}D * estimate)"
            f" / (n - int(label IS NOT NULL) + {prior_weight}D)"
        )
        estimates = (
            lookup_join(estimates, group_stats, group_col, skew_of=tracks)
            .withColumn("estimate", F.expr(smoothed_mean_sql))
            .drop("total", "n")
        )
    return estimates.selectExpr(
        *TRACK_KEY,
        "held_out",
        "known_popularity",
        "greatest(0D, least(100D, estimate)) AS predicted_popularity",
    )
