"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.sources.tables import local_table

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row blob count key length word bits survives place holder version keep findings group "
    "node doc size part score kept class_id keep_id start ids rules dotted.name"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at ``positions`` with tokens unique to this edit."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}of{'-'.join(map(str, positions))}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank or very long texts and null, extreme or duplicate ids."""
    return [
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id, with ñ, 漢字 and 🙂"),
        (901, None),
        (902, ""),
        (903, " \t\r\n"),
        (904, random_text(904, 60_000)),
        (905, "x" * 100_000),
        (906, random_text(906, 70)),
        (906, random_text(906, 70)),
        (907, "one id,\nfirst text"),
        (907, "one id,\nsecond text\n"),
        (None, random_text(908, 70)),
        (None, None),
    ]


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return local_table(spark, rows, schema).repartition(3).select("*", *extra_columns)


def collect_texts(result_df: DataFrame, source_df: DataFrame) -> list[tuple]:
    """Collect (doc_id, text) pairs, asserting that the schema and extra columns are unchanged."""
    rows = result_df.collect()
    assert result_df.dtypes == source_df.dtypes
    assert all(
        list(row[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS for row in rows
    )
    return [(row["doc_id"], row["text"]) for row in rows]


def read_sample_rows(
    data_root: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    path = f"{data_root}/{scale}/documents.parquet"
    table = pq.read_table(path, columns=["doc_id", "text", *columns])
    return list(zip(*(column.to_pylist() for column in table.columns)))
