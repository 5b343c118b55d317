from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from acopio.llm.corpus import row_struct
from acopio.llm.exact_dedup import (
    _hash_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import make_documents, collect_texts, edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

NEAR_IDENTICAL_ROWS = [
    (1, "same"),
    (2, "same"),
    (3, "Same"),
    (4, "same "),
    (5, "p" * 300 + "a"),
    (6, "p" * 300 + "b"),
    (7, "p" * 300 + "a"),
]


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max((i for i in ids if i is not None), default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


def test_only_byte_identical_texts_are_duplicates(spark):
    assert collect_sorted_rows(
        find_exact_duplicates(
            make_documents(spark, NEAR_IDENTICAL_ROWS), [F.length("text").alias("n")]
        )
    ) == [
        (1, 2, 2, False, 4),
        (2, 2, 2, True, 4),
        (3, 3, 1, True, 4),
        (4, 4, 1, True, 5),
        (5, 7, 2, False, 301),
        (6, 6, 1, True, 301),
        (7, 7, 2, True, 301),
    ]


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    hashed_df = _hash_candidates(
        make_documents(spark, NEAR_IDENTICAL_ROWS), row_struct(), 256, 2**20
    )
    assert {row.row.doc_id for row in hashed_df.collect() if row.blob} == {
        1,
        2,
        5,
        6,
        7,
    }


def test_deduplicates_edge_cases_and_skewed_texts_with_saturated_prefilter(shuffling):
    rows = edge_case_rows() + [
        (i, "hot" if i % 3 == 0 else f"text {i // 3}") for i in range(600)
    ]
    groups = expected_groups(rows)
    docs = make_documents(shuffling, rows)
    expected = [(i, *groups[t or ""], i == groups[t or ""][0]) for i, t in rows]
    assert_same_rows(find_exact_duplicates(docs, sieve_words=1), expected)

    deduplicated = collect_texts(drop_exact_duplicates(docs, sieve_words=1), docs)
    assert_same_rows(
        [(i, t or "") for i, t in deduplicated],
        [(i, t) for t, (i, _) in groups.items()],
    )


def test_plan_has_no_python_udfs(spark):
    plan = (
        drop_exact_duplicates(make_documents(spark, NEAR_IDENTICAL_ROWS))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "WindowGroupLimit" in plan.toString()
    assert not any(
        node in plan.toString() for node in ("Python", "InArrow", "InPandas")
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        find_exact_duplicates(docs).collect()
        == collect_texts(drop_exact_duplicates(docs), docs)
        == []
    )
