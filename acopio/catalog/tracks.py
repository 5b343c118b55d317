"""Extract tracks from search result pages.

An *entry* is a non-empty item on a retained page of a search whose outcome is not ``broken``.
A *listing* is the first entry for a track within a search, deduplicated by name and artists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acopio.catalog.pages import (
    CATALOG_KEY,
    PAGE_SIZE,
    SEARCH_KEY,
    TRACK_LIMIT,
    parse_body,
    collect_search_bodies,
    get_stop_reason,
    get_tracks,
    filter_usable_responses,
    with_cutoff,
)
from acopio.operators.joins import lookup_join
from acopio.operators.ordering import top_per_group
from acopio.sources.scratch import materialize, materialize_with_metrics

TRACK_KEY = ["track_name", "artist"]
TRACK_COLUMNS = [*TRACK_KEY, "album", "popularity", "duration_ms"]
ARRIVAL_ORDER = ["page_offset", "item_pos"]
ITEM_KEYS = ("name", "artists", "album", "popularity", "duration_ms")

# Read leaf fields as variants to distinguish an explicit null from a missing key.
_ITEM_SCHEMA = (
    "struct<name: variant, artists: array<struct<name: string>>, album: struct<name: variant>, "
    "popularity: variant, duration_ms: variant>"
)
_NUM_RECENT_SEARCHES = 3


def _explode_kept_pages(searches: DataFrame, outer: bool) -> DataFrame:
    """Return one row per retained page with ``items`` and raw ``body``, skipping broken searches.

    If ``outer`` is set, a search that would yield no rows yields one row with null items.
    """
    explode_fn = "posexplode_outer" if outer else "posexplode"
    kept_pages_sql = (
        "slice(arrays_zip(pages, bodies), 1, IF(outcome = 'broken', 0, pages_kept))"
    )
    pages = F.transform("bodies", lambda body: parse_body(body, _ITEM_SCHEMA))
    stop_reasons = F.transform(
        "pages", lambda page, index: get_stop_reason(page, index * PAGE_SIZE)
    )
    # Drop broken searches with an empty slice: Spark would push a filter down and parse twice.
    return (
        with_cutoff(
            searches.withColumn("pages", pages).withColumn("stops", stop_reasons)
        )
        .selectExpr(
            *SEARCH_KEY, "outcome", f"{explode_fn}({kept_pages_sql}) AS (page_no, kept)"
        )
        .select(
            *SEARCH_KEY,
            "outcome",
            (F.col("page_no") * PAGE_SIZE).alias("page_offset"),
            get_tracks(F.col("kept.pages"))["items"].alias("items"),
            F.col("kept.bodies").alias("body"),
        )
    )


def _item_field_sql(path: str, data_type: str, default: str) -> str:
    return f"IF(item.{path} IS NULL, {default}, try_cast(item.{path} AS {data_type}))"


def _has_known_key_sql(item: str) -> str:
    return "(" + " OR ".join(f"{item}.{key} IS NOT NULL" for key in ITEM_KEYS) + ")"


def explode_page_items(
    searches: DataFrame, outer: bool = False, all_keys: bool = False
) -> DataFrame:
    """Explode retained ``collect_search_bodies`` pages into ``item`` rows with an ``is_entry`` flag.

    ``keys`` holds all of an item's fields as a string map. This needs a second parse, so without
    ``all_keys`` it is populated only for pages with an item that is {} or has only unknown keys.
    """
    has_ambiguous_item = F.expr(
        f"exists(items, i -> i IS NOT NULL AND NOT {_has_known_key_sql('i')})"
    )
    item_maps = get_tracks(parse_body(F.col("body"), "map<string, string>"))["items"]
    return (
        _explode_kept_pages(searches, outer)
        .withColumn(
            "maps", item_maps if all_keys else F.when(has_ambiguous_item, item_maps)
        )
        .select("*", F.posexplode_outer("items").alias("item_pos", "item"))
        .selectExpr(
            *SEARCH_KEY,
            "outcome",
            *ARRIVAL_ORDER,
            "item",
            "get(maps, item_pos) AS keys",
        )
        .withColumn(
            "is_entry", F.expr(f"{_has_known_key_sql('item')} OR size(keys) > 0")
        )
    )


def parse_search_items(searches: DataFrame, outer: bool = False) -> DataFrame:
    """Flatten the items from ``explode_page_items`` into typed columns.

    A missing key defaults to '' or 0, while an explicit null stays null. ``credits`` lists the
    non-empty artist names, and ``artist`` is their comma-separated concatenation.
    """
    return (
        explode_page_items(searches, outer)
        .selectExpr(
            *SEARCH_KEY,
            "outcome",
            *ARRIVAL_ORDER,
            "is_entry",
            _item_field_sql("name", "string", "''") + " AS track_name",
            "coalesce(filter(item.artists.name, name -> name != ''), array()) AS credits",
            _item_field_sql("album.name", "string", "''") + " AS album",
            _item_field_sql("popularity", "bigint", "0L") + " AS popularity",
            _item_field_sql("duration_ms", "bigint", "0L") + " AS duration_ms",
        )
        .withColumn("artist", F.array_join("credits", ", "))
    )


def extract_track_entries(
    responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Return the track entries of all searches, including duplicates."""
    entries = parse_search_items(
        collect_search_bodies(
            filter_usable_responses(responses, track_limit), track_limit
        )
    ).where("is_entry")
    return entries.select(*SEARCH_KEY, *ARRIVAL_ORDER, *TRACK_COLUMNS, "credits")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per track in each search, even if a later duplicate is more popular.

    The number of entries per search is bounded, and they are already co-located.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*SEARCH_KEY, *TRACK_KEY).orderBy(*ARRIVAL_ORDER)
    )
    return entries.withColumn("copy", row_number).where("copy = 1").drop("copy")


def extract_track_listings(
    responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Return the deduplicated track entries of every search."""
    return deduplicate_entries(extract_track_entries(responses, track_limit))


def with_popularity_rank(listings: DataFrame) -> DataFrame:
    """Rank each search's listings as ``place``, by descending popularity and then arrival order."""
    window = Window.partitionBy(*SEARCH_KEY).orderBy(
        F.desc_nulls_last("popularity"), *ARRIVAL_ORDER
    )
    return listings.select(
        *SEARCH_KEY, F.row_number().over(window).alias("place"), *TRACK_COLUMNS
    )


def of_latest_run(rows: DataFrame) -> DataFrame:
    """Keep the rows with the highest ``run_id`` for each market and genre.

    Spark also drops older runs before the shuffle, so each task sends at most one search per key.
    """
    run_rank = F.rank().over(Window.partitionBy(*CATALOG_KEY).orderBy(F.desc("run_id")))
    return rows.withColumn("age", run_rank).where("age = 1").drop("age")


def get_latest_listings(
    responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Return the ranked listings of the latest non-empty search for each market and genre."""
    return with_popularity_rank(
        deduplicate_entries(
            of_latest_run(extract_track_entries(responses, track_limit))
        )
    )


def get_current_catalogs(
    responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Compute ``get_latest_listings`` over a long history with minimal parsing.

    The most recent searches of each catalog are selected by key columns alone and parsed first.
    The full history is parsed only for catalogs whose recent searches have no tracks.
    """
    search_keys = responses.select(*SEARCH_KEY).distinct()
    recent_searches, search_metrics = materialize_with_metrics(
        top_per_group(
            search_keys, CATALOG_KEY, [F.desc("run_id")], _NUM_RECENT_SEARCHES
        ),
        oldest_run=F.min("run_id"),
        catalogs=F.expr("count_if(place = 1)"),
    )
    recent_responses = responses.where(F.col("run_id") >= search_metrics["oldest_run"])
    recent_listings, listing_metrics = materialize_with_metrics(
        get_latest_listings(
            lookup_join(
                recent_responses,
                recent_searches.select(*SEARCH_KEY),
                SEARCH_KEY,
                "left_semi",
            ),
            track_limit,
        ),
        catalogs=F.expr("count_if(place = 1)"),
    )
    if listing_metrics["catalogs"] == search_metrics["catalogs"]:
        return recent_listings
    catalogs_with_history = recent_searches.where(
        F.col("place") == _NUM_RECENT_SEARCHES
    ).select(*CATALOG_KEY)
    missing_catalogs = catalogs_with_history.join(
        recent_listings, CATALOG_KEY, "left_anti"
    )
    if missing_catalogs.isEmpty():
        return recent_listings
    fallback_listings = get_latest_listings(
        lookup_join(responses, missing_catalogs, CATALOG_KEY, "left_semi"), track_limit
    )
    return recent_listings.unionByName(materialize(fallback_listings))
