"""Cross-document line deduplication using only built-in Spark functions.

Only hashes are sorted. The result is a run-length encoded bitmap per document, which can be
stored alongside the corpus and applied at read time.
"""

from __future__ import annotations

import string
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acopio.llm.corpus import document_id, row_struct, text_or_empty
from acopio.operators.joins import lookup_join
from acopio.operators.sizing import repartition_if_small
from acopio.sources.scratch import materialize_with_metrics, materialize_with_cleanup

_WHITESPACE = " \t\n\x0b\x0c\r"
_SAMPLED_LINES_PER_PARTITION = 200
_HOT_KEY_SAMPLE_THRESHOLD = 50


def build_line_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_lines, n_dropped, keep)`` for documents with lines to drop.

    Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line
    with ASCII whitespace trimmed and A to Z lowercased. If a key has at least ``min_length`` code
    points and appears under at least ``min_documents`` ids, only the document with the largest id
    keeps it, with all its occurrences. Rows with the same id count as one document, and null is
    the smallest id. Lines and texts are never truncated. Other columns are ignored, and empty
    input returns no rows.

    ``keep`` is the bitmap of retained lines, encoded as zero-based ``(start, length)`` runs.
    ``text_hash`` identifies the version of the text it applies to.
    """
    return materialize_with_cleanup(
        docs.sparkSession, partial(_compute_bitmaps, docs, min_length, min_documents)
    )


def _compute_bitmaps(docs: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    lines, metrics = materialize_with_metrics(
        _hash_lines(docs, min_length), lines=F.count("*")
    )
    dropped_lines = (
        _find_later_occurrences(lines, metrics["lines"], min_documents)
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(F.sort_array(F.collect_set("line_no")).alias("gaps"))
    )
    runs = F.zip_with(
        F.array_prepend("gaps", -1),
        F.array_append("gaps", F.col("n_lines")),
        lambda gap, end: F.struct(
            (gap + 1).alias("start"), (end - gap - 1).alias("length")
        ),
    )
    keep_runs = F.filter(runs, lambda run: run["length"] > 0)
    return dropped_lines.withColumns(
        {"n_dropped": F.size("gaps"), "keep": keep_runs}
    ).drop("gaps")


def apply_line_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Filter each document's lines by its bitmap; documents without a bitmap are unchanged.

    A text with all its lines removed becomes empty, and a null text stays null. No rows are
    dropped, and other columns are preserved regardless of their names.

    ``count_as`` names a column to add or replace with the number of lines removed from each row.
    """

    def join_retained_lines(lines: Column) -> Column:
        runs = F.transform(
            "keep", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    join_key = F.struct(document_id(), F.xxhash64(text_or_empty()).alias("text_hash"))
    rows = docs.select(row_struct(), join_key.alias("version"))
    bitmap_lookup = bitmaps.select(
        F.struct("doc_id", "text_hash").alias("version"), "n_dropped", "keep"
    )
    # The one-element array makes Spark split the text once rather than once per run.
    text = F.transform(F.array(F.split("row.text", "\n")), join_retained_lines)[0]
    text = F.when(F.col("keep").isNotNull(), text).otherwise(F.col("row.text"))
    updated_row = F.col("row").withField("text", text)
    if count_as:
        updated_row = updated_row.withField(
            count_as, F.coalesce("n_dropped", F.lit(0)).cast("bigint")
        )
    return (
        lookup_join(rows, bitmap_lookup, "version", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each normalised line of at least ``min_length``."""
    split_docs = repartition_if_small(
        docs.select(document_id(), text_or_empty())
    ).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.split("text", "\n").alias("lines"),
    )
    lines = split_docs.withColumn("n_lines", F.size("lines")).select(
        "doc_id",
        "text_hash",
        "n_lines",
        F.posexplode_outer("lines").alias("line_no", "line"),
    )
    line = F.col("line")
    # For ASCII input, lower is equivalent to translate and many times faster.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        lines.withColumn("line", F.btrim(line, F.lit(_WHITESPACE)))
        .where(F.length(line) >= min_length)
        .withColumn("key", F.substring(F.unhex(F.sha2(key, 256)), 1, 16))
        .drop("line")
    )


def _find_later_occurrences(
    lines: DataFrame, total_lines: int, min_documents: int
) -> DataFrame:
    """Return occurrences of each frequent key outside the document with its largest id.

    A regular key's rows are contiguous in one range partition. To avoid skew, a hot key is split
    across partitions by document, and its rows carry precomputed global aggregates.
    """
    is_hot_key = F.col("holders").isNotNull()
    partitioned = (
        lines.join(F.broadcast(_find_hot_keys(lines, total_lines)), "key", "left")
        .withColumn("piece", F.when(is_hot_key, F.col("doc_id")))
        .repartitionByRange("key", "piece")
        .sortWithinPartitions("key", "piece", F.desc("doc_id"), "line_no")
    )
    key_window = Window.partitionBy("key", "piece")
    doc_rank = F.dense_rank().over(key_window.orderBy(F.desc("doc_id")))
    is_first = F.when(is_hot_key, F.expr("doc_id <=> keeper")).otherwise(
        F.col("place") == 1
    )
    return (
        partitioned.withColumn("place", doc_rank)
        .withColumn("documents", F.coalesce("holders", F.max("place").over(key_window)))
        .where(~is_first & (F.col("documents") >= min_documents))
    )


def _find_hot_keys(lines: DataFrame, total_lines: int) -> DataFrame:
    """Return each hot key's exact maximum id (``keeper``) and document count (``holders``).

    Hot keys are detected by sampling, giving at most about four per shuffle partition. Sampling
    affects only partitioning, never which lines are dropped.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(
        1.0, _SAMPLED_LINES_PER_PARTITION * num_partitions / max(total_lines, 1)
    )
    sample_counts = lines.sample(fraction, seed=0).groupBy("key").count()
    hot_keys = sample_counts.where(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD).select(
        "key"
    )
    return (
        lines.join(F.broadcast(hot_keys), "key", "left_semi")
        .groupBy("key")
        .agg(
            F.max("doc_id").alias("keeper"),
            F.count_distinct(F.struct("doc_id")).alias("holders"),
        )
    )
