from __future__ import annotations

from collections import defaultdict
from functools import partial

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from acopio.llm.queries import PACKING_TOKENIZER
from acopio.llm.word_cache import get_tokenizer_path
from acopio.sources.store import Snapshot
from tests.llm.support import (
    make_documents,
    replace_words,
    collect_texts,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import run_concurrently, create_session

SCHEMA = "doc_id bigint, text string, lang string"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, data_root, tmp_path):
    docs_by_prefix = {
        text[:40]: (text, lang) for _, text, lang in read_sample_rows(data_root, "lang")
    }
    first_lines = {text.split("\n")[0]: lang for text, lang in docs_by_prefix.values()}
    clean_rows = [
        (i, text, lang)
        for i, (text, lang) in enumerate(first_lines.items())
        if len(set(text.split())) > 60 and not any(map(str.isdigit, text))
    ][:40]
    (
        (duplicate_id, text, lang),
        (_, near_dup_text, near_dup_lang),
        (secret_doc_id, secret_doc_text, secret_doc_lang),
    ) = clean_rows[:3]
    # Dummy password for testing only.
    rows = [row for row in clean_rows if row[0] != secret_doc_id] + [
        (secret_doc_id, f"{secret_doc_text} password=made-up-1", secret_doc_lang),
        (5001, text, lang),
        (5002, replace_words(near_dup_text, 0), near_dup_lang),
        (5003, "12 34 56", "en"),
        (5004, None, None),
    ]
    make_documents(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    token_ids_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += chunk.ids
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = {i: text for i, text, _ in clean_rows if i != duplicate_id}
    expected |= {5001: text, secret_doc_id: f"{secret_doc_text} password=*********"}
    assert {
        i: tokenizer.decode(ids[:-1]) for i, ids in token_ids_by_doc.items()
    } == expected


def test_subsequent_run_masks_secrets_using_existing_ledger(spark, tmp_path):
    session = create_session(spark, {corpus_pipeline.LEDGER_SETTING: str(tmp_path)})
    for doc_id in (1, 2):
        # Dummy password for testing only.
        docs = make_documents(session, [(doc_id, "password=made-up-1")])
        masked_df = STAGES["secret_scan"](session, docs, "")
        assert collect_texts(masked_df, docs) == [(doc_id, "password=*********")]
        assert Snapshot(spark, str(tmp_path)).version == 1


@pytest.fixture(scope="module")
def run_alone(spark):
    """Run each stage in isolation on edge-case and empty input; return futures by (stage, case)."""

    def run_stage(name, rows):
        docs = make_documents(
            spark, [(*row, "en" if row[0] else None) for row in rows], SCHEMA
        )
        result_df = STAGES[name](spark, docs, "")
        return (
            result_df.collect() if name == "packing" else collect_texts(result_df, docs)
        )

    cases = {"odd": edge_case_rows(), "empty": []}
    return run_concurrently(
        {(n, c): partial(run_stage, n, cases[c]) for n in STAGES for c in cases}
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(run_alone, name):
    assert run_alone[name, "empty"].result() == []
    ids = [row[0] for row in run_alone[name, "odd"].result()]
    assert {904, 906, 907, None} <= set(ids)
    assert ids.count(906) == (1 if name.endswith("dedup") else 2)
    expected_blank_count = {"language_id": 0, "exact_dedup": 2, "near_dedup": 1}.get(
        name, 3
    )
    assert len({901, 902, 903} & set(ids)) == expected_blank_count
