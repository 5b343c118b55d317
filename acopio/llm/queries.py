"""Queries that run each corpus operator with production settings on a full table in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.llm.corpus import read_documents, read_embeddings, text_or_empty
from acopio.llm.exact_dedup import find_exact_duplicates
from acopio.llm.language_id import fit_language_model, identify_languages
from acopio.llm.line_dedup import apply_line_bitmaps, build_line_bitmaps
from acopio.llm.near_duplicates import cluster_near_duplicates
from acopio.llm.packing import pack_documents
from acopio.llm.permutation_index import build_index, search
from acopio.llm.repeated_passages import remove_repeated_passages
from acopio.llm.secret_scan import BASE_RULES, scan_secrets
from acopio.llm.sentence_pieces import encode_texts
from acopio.llm.sharding import assign_shards
from acopio.llm.word_cache import get_tokenizer_path
from acopio.sources.scratch import scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 8


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent lines dropped from each document, and hash the remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", text_or_empty())
    with_line_counts_df = docs.withColumn(
        "n_lines", F.size(F.split("text", "\n")).cast("bigint")
    )
    deduplicated_df = apply_line_bitmaps(
        with_line_counts_df, build_line_bitmaps(docs), count_as="n_dropped"
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return search(build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages of 50 words or more, and its deduplicated text."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of the credentials found in each document."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned_df = scan_secrets(
        read_documents(spark, data_dir), scratch_folder(spark, "ledger")
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight contiguous shards balanced by byte size."""
    return assign_shards(read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they round-trip to its text."""
    encoded_df = encode_texts(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.withColumn("n_pieces", F.size("ids").cast("bigint"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(read_documents(spark, data_dir), carry=[digest])


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and return the position of each document chunk."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID, keep_ids=False)
