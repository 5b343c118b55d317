"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one and processes texts without truncation.
All stages but the last preserve the input columns, whatever their names. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from acopio.llm.corpus import read_documents
from acopio.llm.exact_dedup import drop_exact_duplicates
from acopio.llm.language_id import fit_language_model, filter_by_language
from acopio.llm.near_duplicates import drop_near_duplicates
from acopio.llm.packing import assemble_sequences, pack_documents
from acopio.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from acopio.llm.secret_scan import mask_secrets
from acopio.llm.word_cache import get_tokenizer_path
from acopio.session import build_session, default_settings
from acopio.sources.outputs import write_table
from acopio.sources.scratch import (
    materialize_with_cleanup,
    release,
    scratch_folder,
    scratch_scope,
)

MIN_LANGUAGE_SCORE = 0.4
LEDGER_SETTING = "spark.acopio.secretLedger"
# Every task holds an Arrow batch (64 MB by default) twice off-heap: in the JVM and in Python.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured.

    Stages are evaluated lazily, so a stage called on its own leaves this setting in place.
    """
    for key, value in SMALL_BATCHES.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows and rows with a
    null label or id are scored like any other. If no row has a label, every text containing a
    letter is kept.
    """
    _set_arrow_batch_limit(spark)
    return filter_by_language(
        docs, fit_language_model(docs), min_score=MIN_LANGUAGE_SCORE
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null and empty texts are treated as equal, and a null id sorts lowest. Exactly one row is kept
    among identical or tied rows.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null, empty and blank texts form one cluster, and a null id is kept only if its cluster has no
    other id. Exactly one row is kept among identical or tied rows.
    """
    _set_arrow_batch_limit(spark)
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every credential, preserving the surrounding text.

    All rows are kept, including duplicates and rows with a null id or text. If
    ``spark.acopio.secretLedger`` is set to a directory, texts scanned by an earlier run are not
    rescanned.
    """
    _set_arrow_batch_limit(spark)
    ledger_dir = spark.conf.get(LEDGER_SETTING, None) or scratch_folder(spark, "ledger")
    return mask_secrets(docs, ledger_dir)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each assigned a position in a 2048-token sequence.

    All rows are packed, including duplicates. A null or empty text yields only the end-of-document
    token.
    """
    _set_arrow_batch_limit(spark)
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    to_release = []
    with default_settings(spark, SMALL_BATCHES):
        for _, stage in STAGES:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
            release(*to_release)
            to_release = [docs]
    return docs


def main() -> None:
    """Run the stages and publish the padded training sequences as <output>/sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of documents.parquet")
    parser.add_argument(
        "--output", required=True, help="folder for the table of sequences"
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        sequences = assemble_sequences(run(spark, args.data), pad_id=END_OF_DOCUMENT_ID)
        output_df = write_table(sequences, args.output, "sequences")
    print(f"wrote {output_df.count():,} sequences to {args.output}/sequences")


if __name__ == "__main__":
    main()
