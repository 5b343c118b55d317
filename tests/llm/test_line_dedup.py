from __future__ import annotations

import random
import re
from collections import defaultdict

from acopio.llm.line_dedup import apply_line_bitmaps, build_line_bitmaps
from tests.llm.support import make_documents, collect_texts, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted_rows

FOOTER = "All rights reserved by the Émile company"


def remove_frequent_lines(rows, min_length=40, min_documents=5):
    def normalise(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalise(line)]
        is_boilerplate = (
            len(normalise(line)) >= min_length and len(ids) >= min_documents
        )
        return not is_boilerplate or doc_id == max(ids - {None})

    return [
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in rows
    ]


def test_bitmaps_encode_runs_of_retained_lines(spark):
    assert len(FOOTER) == 40
    rows = [
        (1, f"a\n{FOOTER}\n{FOOTER}\nb\nc"),
        (2, f"\t{FOOTER.replace('rights', 'RIGHTS')} \r"),
        (3, f"{FOOTER}\n"),
        (4, f"{FOOTER[1:]}\n{FOOTER}"),
        (5, f"{FOOTER}\nkept twice\n{FOOTER}"),
        (6, FOOTER.replace("É", "é")),
    ]
    bitmaps = build_line_bitmaps(make_documents(spark, rows)).drop("text_hash")
    assert collect_sorted_rows(bitmaps) == [
        (1, 5, 2, [(0, 1), (3, 2)]),
        (2, 1, 1, []),
        (3, 2, 1, [(1, 1)]),
        (4, 2, 1, [(0, 1)]),
    ]


def test_line_frequency_counts_distinct_documents(spark):
    rows = [(i, "\n".join([FOOTER] * 100)) for i in (1, 2, 3, 4, 4)]
    assert build_line_bitmaps(make_documents(spark, rows)).collect() == []


def test_skewed_lines_and_edge_cases_match_brute_force(shuffling):
    rng = random.Random(1)
    line_pool = (
        [random_text(seed, rng.randint(3, 9)) for seed in range(250)]
        + [FOOTER] * 120
        + [""] * 9
    )
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9)))) for i in range(300)
    ]
    rows += [*edge_case_rows(), rows[5], (None, FOOTER), (6, f"another text\n{FOOTER}")]
    rows.append((400, "\n".join([FOOTER, "short"] * 20_000)))
    rows.append((401, FOOTER))
    docs = make_documents(shuffling, rows)
    deduplicated = collect_texts(
        apply_line_bitmaps(docs, build_line_bitmaps(docs)), docs
    )
    assert_same_rows(deduplicated, remove_frequent_lines(rows))


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert collect_texts(apply_line_bitmaps(docs, build_line_bitmaps(docs)), docs) == []
