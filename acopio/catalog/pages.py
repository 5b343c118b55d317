"""Parse raw search responses and determine which pages to keep.

A *search* is one run's pagination through one genre in one market. The page at each offset comes
from the first successful attempt. Pagination stops at the first page that is missing or malformed,
has no items, or starts at or past the reported total.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.operators.sizing import repartition_if_small
from acopio.sources.tables import SCHEMAS

CATALOG_KEY = ["country", "genre"]
SEARCH_KEY = ["run_id", *CATALOG_KEY]
RESPONSE_KEY = [*SEARCH_KEY, "page_offset", "attempt"]

PAGE_SIZE = 10
TRACK_LIMIT = 50
HOME_MARKET = "CO"
# Genres to search when a run does not specify any.
DEFAULT_GENRES = (
    "pop",
    "rock",
    "latin",
    "reggaeton",
    "salsa",
    "cumbia",
    "vallenato",
    "hip-hop",
    "r-n-b",
    "electronic",
    "jazz",
    "classical",
    "country",
    "metal",
    "indie",
    "folk",
    "blues",
    "soul",
    "trap",
    "bachata",
)

# Placeholder schema that makes the parser skip the contents of each item.
UNPARSED_ITEM_SCHEMA = "struct<_unread: string>"

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw responses from Parquet or JSON Lines files using the declared schema."""
    return spark.read.load(path, file_format, SCHEMAS["search_pages"], mode="FAILFAST")


def get_page_offsets(track_limit: int = TRACK_LIMIT) -> range:
    """Return the offsets a search may fetch.

    The limit is rounded up to whole pages, so a limit of 25 allows 30 tracks.
    """
    if track_limit < 1:
        raise ValueError("the track budget must be at least 1")
    return range(0, track_limit, PAGE_SIZE)


def parse_body(body: Column, item_schema: str = UNPARSED_ITEM_SCHEMA) -> Column:
    """Parse a response body for use with ``is_valid_json_object`` and ``get_tracks``.

    The parser ignores anything after the first JSON value. To detect trailing content, the body
    is wrapped in an array, followed by a sentinel with a random key that the body cannot contain.
    The body is a single value only if the sentinel is the second element.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    tracks_field = f"tracks: struct<total: bigint, items: array<{item_schema}>>"
    return _parse_with_sentinel(wrapped, tracks_field)


def _parse_with_sentinel(wrapped: Column, *fields: str) -> Column:
    fields_ddl = ", ".join([f"{_SENTINEL}: boolean", *fields])
    return F.from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields_ddl}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def is_valid_json_object(parsed: Column) -> Column:
    """Return whether the body is exactly one JSON object. The result is never null.

    The parser also flags type mismatches as corrupt, but those should invalidate only the value,
    not the whole search. Corrupt records are therefore reparsed to check the syntax alone.
    """

    def is_single_object(result: Column) -> Column:
        body = F.get(result[_SENTINEL], 0)
        sentinel = F.get(result[_SENTINEL], 1)
        return (
            result["unreadable"].isNull()
            & body.isNotNull()
            & sentinel[_SENTINEL].isNotNull()
        )

    corrupt = parsed["unreadable"]
    return F.when(corrupt.isNull(), is_single_object(parsed)).otherwise(
        is_single_object(_parse_with_sentinel(corrupt))
    )


def get_tracks(parsed: Column) -> Column:
    """Return the body's ``tracks`` struct, containing ``total`` and ``items``."""
    return F.get(parsed[_SENTINEL], 0)["tracks"]


def get_stop_reason(parsed: Column, offset: Column) -> Column:
    """Return the reason pagination stops at this page, or ``none`` if it continues."""
    tracks = get_tracks(parsed)
    return (
        F.when(~is_valid_json_object(parsed), "broken")
        .when(F.coalesce(F.array_size(tracks["items"]), F.lit(0)) == 0, "no_items")
        .when(offset >= F.coalesce(tracks["total"], F.lit(0)), "past_total")
        .otherwise("none")
    )


def first_success_sql(value_sql: str, offset: int) -> str:
    """Build a SQL aggregate for ``value_sql`` from the first successful attempt at an offset, if any.

    Partial aggregation collapses any number of retries and duplicate rows before the shuffle.
    """
    return f"min_by({value_sql}, IF(page_offset = {offset} AND http_status = 200, attempt, NULL))"


def filter_usable_responses(
    responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Keep successful responses within the track limit. The filter is pushed down to the scan."""
    within_limit = F.col("page_offset").isin(*get_page_offsets(track_limit))
    return responses.where((F.col("http_status") == 200) & within_limit)


def collect_search_bodies(
    responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Return one row per search with its ``bodies`` ordered by offset.

    This is the only shuffle needed to extract a search's tracks.
    """
    bodies_sql = ", ".join(
        first_success_sql("body", offset) for offset in get_page_offsets(track_limit)
    )
    return responses.groupBy(*SEARCH_KEY).agg(F.expr(f"array({bodies_sql}) AS bodies"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with its ``stop`` reason to keep bodies out of later shuffles."""
    parsed = F.when(F.col("http_status") == 200, parse_body(F.col("body")))
    stop_reason = get_stop_reason(F.col("parsed"), F.col("page_offset"))
    return (
        repartition_if_small(responses)
        .withColumn("parsed", parsed)
        .select(*RESPONSE_KEY, "http_status", stop_reason.alias("stop"))
    )


def stop_at(offset: int) -> str:
    """Build a SQL aggregate over ``classify_responses`` output for the stop reason at an offset."""
    return f"coalesce({first_success_sql('stop', offset)}, 'broken')"


def with_cutoff(searches: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``pages_kept``, derived from each search's per-offset ``stops``."""
    outcome_sql = "coalesce(get(array_remove(stops, 'none'), 0), 'budget')"
    pages_kept_sql = "int(array_position(array_append(stops, 'budget'), outcome) - 1)"
    return searches.withColumn("outcome", F.expr(outcome_sql)).withColumn(
        "pages_kept", F.expr(pages_kept_sql)
    )


def compute_page_cutoff(
    responses: DataFrame, track_limit: int = TRACK_LIMIT
) -> DataFrame:
    """Return each search's stop reason and the number of pages before the cutoff.

    ``outcome`` is ``broken``, ``no_items`` or ``past_total``, or ``budget`` if every page is kept.
    """
    stop_reasons = F.expr(
        f"array({', '.join(map(stop_at, get_page_offsets(track_limit)))}) AS stops"
    )
    searches = classify_responses(responses).groupBy(*SEARCH_KEY).agg(stop_reasons)
    return with_cutoff(searches).select(*SEARCH_KEY, "outcome", "pages_kept")
