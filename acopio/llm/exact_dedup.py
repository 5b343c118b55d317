"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Documents are grouped by length, and those of equal length by a prefix hash. Only documents that
match on both keys are hashed in full. Getting a length from a columnar file requires reading the
text anyway, so the first two keys are computed in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acopio.llm.corpus import content_hash, document_id, row_struct, text_or_empty
from acopio.operators.joins import lookup_join, with_bloom_filter_flag
from acopio.sources.scratch import materialize, materialize_with_cleanup

PREFIX_BYTES = 256
FILTER_BITMAP_WORDS = 2**20


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[Column | str] = (),
    prefix_bytes: int = PREFIX_BYTES,
    sieve_words: int = FILTER_BITMAP_WORDS,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` and the ``carry`` columns for every row.

    Texts of any length match when byte-identical, and null equals empty. ``keep_id`` is the largest
    id in a duplicate group, null only if all its ids are. Repeated rows are counted individually
    and get the same result. Other columns are ignored, and empty input produces no rows.
    """
    payload = F.struct(document_id(), *carry).alias("row")
    hashed = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _hash_candidates(docs, payload, prefix_bytes, sieve_words),
    )
    candidates = hashed.where("blob IS NOT NULL")
    duplicate_groups = materialize(
        candidates.groupBy("blob")
        .agg(F.max("row.doc_id").alias("largest"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    annotated = lookup_join(candidates, duplicate_groups, "blob", "left").unionByName(
        hashed.where("blob IS NULL"), allowMissingColumns=True
    )
    keep_id = F.coalesce("largest", "row.doc_id")
    return annotated.select(
        "row.doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("row.doc_id")).alias("kept"),
        *(
            F.col("row")[name].alias(name)
            for name in hashed.schema["row"].dataType.names[1:]
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    prefix_bytes: int = PREFIX_BYTES,
    sieve_words: int = FILTER_BITMAP_WORDS,
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and breaking ties arbitrarily.

    Null text equals empty text, and null ids sort lowest. All columns are preserved regardless of
    their names, and empty input produces no rows. Documents that the length and prefix filter
    proves unique are never shuffled; for the rest, each task shuffles one row per text.
    """
    hashed = _hash_candidates(docs, row_struct(), prefix_bytes, sieve_words)
    row_number = F.row_number().over(
        Window.partitionBy("blob").orderBy(F.desc("row.doc_id"))
    )
    deduplicated = (
        hashed.where("survives").withColumn("place", row_number).where("place = 1")
    )
    return (
        hashed.where("NOT survives").select("row.*").union(deduplicated.select("row.*"))
    )


def _hash_candidates(
    docs: DataFrame, payload: Column, prefix_bytes: int, sieve_words: int
) -> DataFrame:
    """Return each ``payload``, a candidate flag (``survives``) and each candidate's hash (``blob``).

    The second scan checks for duplicate length and prefix keys with a Bloom filter of at most
    ``sieve_words`` longs, so no text is shuffled. A false positive only costs an extra hash.
    """
    length = F.octet_length(text_or_empty()).alias("length")
    prefix_hash = F.xxhash64(
        F.substring(text_or_empty().cast("binary"), 1, prefix_bytes)
    ).alias("prefix")
    keys = materialize(docs.select(length, prefix_hash))
    duplicate_lengths = materialize(_find_duplicate_keys(keys, "length"))
    candidate_keys = _find_duplicate_keys(
        lookup_join(keys, duplicate_lengths, "length", "left_semi"), "length", "prefix"
    )
    keyed_docs = docs.select(payload, length, prefix_hash, text_or_empty())
    return with_bloom_filter_flag(
        keyed_docs, candidate_keys, "survives", sieve_words
    ).select("row", "survives", F.when(F.col("survives"), content_hash()).alias("blob"))


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().where("count > 1").select(*key_cols)
