from __future__ import annotations

import zlib
from collections import Counter

import pytest

from acopio.llm.sharding import assign_shards, write_shards
from tests.llm.support import make_documents, edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows


def test_assigns_shard_by_document_byte_midpoint(spark):
    rows = [(1, "abc"), (2, None), (3, "ññ"), (4, "123456789")]
    assert collect_sorted_rows(assign_shards(make_documents(spark, rows), 4)) == [
        (1, 4, zlib.crc32(b"abc"), 0, 0),
        (2, 1, 0, 0, 1),
        (3, 5, zlib.crc32("ññ".encode()), 1, 0),
        (4, 10, zlib.crc32(b"123456789"), 3, 0),
    ]


@pytest.mark.parametrize("odd", [False, True])
def test_shards_are_contiguous_balanced_and_gapless(shuffling, odd):
    rows = [(i, "x" * (i * 37 % 5000)) for i in range(500)] + (
        edge_case_rows() if odd else []
    )
    assignments = sorted(
        assign_shards(make_documents(shuffling, rows), 8).collect(), key=lambda r: r[3:]
    )
    assert [(row.doc_id,) for row in assignments] == sorted(
        ((i,) for i, _ in rows), key=lambda row: (row[0] is not None, row[0] or 0)
    )
    counts, sizes = Counter(), Counter()
    for row in assignments:
        assert row.slot == counts[row.shard]
        counts[row.shard] += 1
        sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in assignments)
    assert all(
        abs(sizes[shard] - sizes.total() / 8) <= max_doc_size for shard in range(8)
    )


def test_written_shards_match_assignments(shuffling, tmp_path):
    docs_df = make_documents(shuffling, edge_case_rows())
    write_shards(docs_df, 3, str(tmp_path), "shards")
    written_df = shuffling.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select("doc_id", "text"), edge_case_rows())
    assignment_columns = ["doc_id", "shard", "slot"]
    assert_same_rows(
        written_df.select(assignment_columns),
        assign_shards(docs_df, 3).select(assignment_columns),
    )


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 8).collect() == []
