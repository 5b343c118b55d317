"""Report on extraction runs: results, data quality and pages left to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.catalog.pages import (
    CATALOG_KEY,
    DEFAULT_GENRES,
    SEARCH_KEY,
    TRACK_LIMIT,
    is_valid_json_object,
    classify_responses,
    get_page_offsets,
    parse_body,
    collect_search_bodies,
    stop_at,
    get_tracks,
    filter_usable_responses,
)
from acopio.catalog.tracks import (
    ARRIVAL_ORDER,
    ITEM_KEYS,
    TRACK_KEY,
    explode_page_items,
    parse_search_items,
)
from acopio.operators.joins import lookup_join
from acopio.sources import filesystem
from acopio.sources.outputs import publish, staging_folder

VALID_RESPONSES_TABLE = "sound_answers"
QUARANTINED_RESPONSES_TABLE = "quarantined_answers"

_EMPTY_VALUE_PATTERN = r"\A(|0|\[\s*\]|\{\s*\})\z"


def get_requested_searches(runs: DataFrame) -> DataFrame:
    """Return each run's requested searches, using the default genres if it specifies none."""
    genres = F.when(F.array_size("genres") > 0, F.col("genres")).otherwise(
        F.lit([*DEFAULT_GENRES])
    )
    return runs.select(
        "run_id",
        "country",
        F.explode(F.array_distinct(F.array_compact(genres))).alias("genre"),
    )


def build_run_report(
    runs: DataFrame, responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Return track counts before and after deduplication for each requested search.

    ``status`` is ``not_started``, ``broken``, ``empty`` or ``ok``.
    """
    track_counts = (
        parse_search_items(collect_search_bodies(responses, track_limit), outer=True)
        .groupBy(*SEARCH_KEY, "outcome", *TRACK_KEY)
        .agg(F.count_if("is_entry").alias("copies"))
        .groupBy(*SEARCH_KEY, "outcome")
        .agg(F.sum("copies").alias("found"), F.expr("count_if(copies > 0) AS kept"))
    )
    status_sql = """CASE WHEN outcome IS NULL THEN 'not_started' WHEN outcome = 'broken' THEN 'broken'
                     WHEN found = 0 THEN 'empty' ELSE 'ok' END AS status"""
    return (
        get_requested_searches(runs)
        .join(track_counts, SEARCH_KEY, "left")
        .selectExpr(
            "run_id",
            "genre",
            "country",
            status_sql,
            "coalesce(found, 0) AS tracks_found",
            "coalesce(kept, 0) AS tracks_kept",
        )
    )


def compute_catalog_staleness(
    runs: DataFrame, responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Compute how far the catalog lags behind its latest request, per requested market and genre.

    A failed or empty search leaves the previous catalog in place, which can hide an outage.
    ``catalog_run_id`` and ``days_behind`` are null if no run ever delivered tracks.
    """
    run_dates = runs.select("run_id", F.to_date("started_at").alias("day"))
    successful_run_id = F.expr("IF(status = 'ok', run_id, NULL)")
    return (
        lookup_join(
            build_run_report(runs, responses, track_limit),
            run_dates,
            "run_id",
            skew_of=get_requested_searches(runs),
        )
        .groupBy(*CATALOG_KEY)
        .agg(
            F.count("*").alias("requests"),
            F.count(successful_run_id).alias("delivered"),
            F.max("run_id").alias("last_run_id"),
            F.max_by("status", "run_id").alias("last_status"),
            F.max(successful_run_id).alias("catalog_run_id"),
            F.datediff(
                F.max_by("day", "run_id"), F.max_by("day", successful_run_id)
            ).alias("days_behind"),
        )
    )


def build_resume_requests(
    runs: DataFrame, responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Return the pages that incomplete searches still need, with the attempt count for each.

    Pages after one that ends the search are excluded.
    """
    pages_sql = ", ".join(
        f"struct({offset} AS page_offset, {stop_at(offset)} AS stop, "
        f"count_if(page_offset = {offset}) AS attempts_made)"
        for offset in get_page_offsets(track_limit)
    )
    terminal_pages_sql = (
        "filter(pages, page -> page.stop IN ('no_items', 'past_total'))"
    )
    requested = get_requested_searches(runs).withColumn("asked", F.lit(True))
    return (
        classify_responses(responses)
        .distinct()
        .unionByName(requested, allowMissingColumns=True)
        .groupBy(*SEARCH_KEY)
        .agg(F.expr(f"array({pages_sql}) AS pages"), F.bool_or("asked").alias("asked"))
        .where("asked")
        .selectExpr(
            *SEARCH_KEY,
            f"get({terminal_pages_sql}, 0).page_offset AS last_offset",
            "inline(pages)",
        )
        .where("stop = 'broken' AND (last_offset IS NULL OR page_offset < last_offset)")
        .select("run_id", "genre", "page_offset", "country", "attempts_made")
    )


def with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check a response fails, or null if it is valid."""
    status = F.col("http_status")
    tracks = get_tracks(F.col("parsed"))
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status == 429, "rate_limited")
        .when(status == 401, "unauthorized")
        .when(status != 200, "http_error")
        .when(~is_valid_json_object(F.col("parsed")), "bad_json")
        .when(tracks.isNull(), "no_tracks")
        .when(tracks["items"].isNull(), "no_items")
        .when(tracks["total"].isNull(), "no_total")
    )
    parsed = F.when(status == 200, parse_body(F.col("body")))
    return (
        responses.withColumn("parsed", parsed)
        .withColumn("reason", reason)
        .drop("parsed")
    )


def quarantine_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Split distinct responses into the ``sound_answers`` and ``quarantined_answers`` tables.

    Both tables are written in one pass and keep the raw body. Returns the quarantine table, read
    back from storage.
    """
    spark = responses.sparkSession
    classified = with_rejection_reason(responses.distinct())
    staging_dir = staging_folder(output_dir)
    target_table = F.when(F.isnull("reason"), VALID_RESPONSES_TABLE).otherwise(
        QUARANTINED_RESPONSES_TABLE
    )
    classified.withColumn("table", target_table).write.partitionBy("table").parquet(
        staging_dir
    )
    for table_name in (VALID_RESPONSES_TABLE, QUARANTINED_RESPONSES_TABLE):
        partition_dir = f"{staging_dir}/table={table_name}"
        if not filesystem.exists(spark, partition_dir):
            classified.where(F.lit(False)).write.parquet(partition_dir)
        publish(spark, partition_dir, output_dir, table_name)
    return spark.read.schema(classified.schema).parquet(
        f"{output_dir}/{QUARANTINED_RESPONSES_TABLE}"
    )


def compute_field_completeness(
    responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Count missing, null and empty values per run and item field.

    ``unusable`` is true if the field is missing, null or empty in every entry of the run.
    """

    def build_counts_sql(key: str) -> str:
        raw_value = f"keys['{key}']"
        is_present = f"map_contains_key(keys, '{key}')"
        # Check scalar fields as variants: as text, the title "0" and the number 0 are identical.
        is_empty = (
            f"{raw_value} RLIKE r'{_EMPTY_VALUE_PATTERN}'"
            if key in ("artists", "album")
            else f"""to_json(item.{key}) IN ('""', '[]', '{{}}', '0')"""
        )
        return f"""struct(
            '{key}' AS field_name,
            count(*) AS entries,
            count(*) - count_if({is_present}) AS missing,
            count_if({is_present} AND {raw_value} IS NULL) AS null_values,
            count_if({is_empty}) AS empty_values)"""

    counts_sql = ", ".join(map(build_counts_sql, ITEM_KEYS))
    return (
        explode_page_items(
            collect_search_bodies(
                filter_usable_responses(responses, track_limit), track_limit
            ),
            all_keys=True,
        )
        .where("is_entry")
        .groupBy("run_id")
        .agg(F.expr(f"array({counts_sql}) AS tallies"))
        .select("run_id", F.inline("tallies"))
        .withColumn(
            "unusable", F.expr("missing + null_values + empty_values = entries")
        )
    )


def audit_duplicates(entries: DataFrame) -> DataFrame:
    """Report the data lost by keeping only the first copy of each duplicated track in a search."""
    return (
        entries.groupBy(*SEARCH_KEY, *TRACK_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("album").alias("albums"),
            F.min_by("popularity", F.struct(*ARRIVAL_ORDER)).alias("kept_popularity"),
            F.max("popularity").alias("best_popularity"),
        )
        .where("copies > 1")
        .withColumn("popularity_lost", F.expr("best_popularity - kept_popularity"))
    )
