from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from acopio.llm import queries
from acopio.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force(rows, window):
    """Yield the expected rows by indexing every sliding window of words to find repeats."""
    occurrences_by_hash = defaultdict(list)
    for doc_id, text in collect_sorted_rows(set(rows)):
        words = (text or "").encode().split()
        for start in range(len(words) - window + 1):
            occurrences_by_hash[hash(tuple(words[start : start + window]))].append(
                (doc_id, text, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in filter(
        lambda group: len(group) > 1, occurrences_by_hash.values()
    ):
        for rank, (doc_id, text, start) in enumerate(occurrences):
            repeated[doc_id, text].update(range(start, start + window))
            removed[doc_id, text].update(range(start, start + window) if rank else ())
    for row in rows:
        leading_space, *words = re.split(r"(?a)(?<!\S)(?=\S)", row[1] or "")
        spans = groupby(range(len(words)), repeated[row].__contains__)
        runs = [list(run) for is_repeated, run in spans if is_repeated]
        text = leading_space + "".join(
            word for i, word in enumerate(words) if i not in removed[row]
        )
        passages = [(run[0], run[-1] + 1) for run in runs]
        yield row[0], len(words), len(repeated[row]), len(removed[row]), passages, text


def test_minimum_passage_length_is_50_words(spark):
    long = random_text(1, 50)
    short = random_text(2, 49)
    rewrapped = long.replace(" ", "\n")
    rows = [(2, f"a {rewrapped}  b {short}"), (1, f"{short} c {long}"), (3, long)]
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents(spark, rows))
    ) == [
        (1, 100, 50, 0, [(50, 100)], f"{short} c {long}"),
        (2, 101, 50, 50, [(1, 51)], f"a b {short}"),
        (3, 50, 50, 50, [(0, 50)], ""),
    ]


@pytest.mark.parametrize("suffixes_per_sort", [100_000, 40, 1])
def test_overlapping_repeats_and_edge_cases_match_brute_force(
    shuffling, suffixes_per_sort
):
    rng = random.Random(suffixes_per_sort)
    rows = [(i, " ".join(rng.choices("abñ", k=rng.randrange(60)))) for i in range(150)]
    frequent_passage = random_text(1000, 12)
    rows += [
        (200 + i, f"{random_text(i, i % 9)} {frequent_passage} {random_text(i, i % 7)}")
        for i in range(90)
    ]
    rows += [(300, "z " * 500), *edge_case_rows()]
    result_df = remove_repeated_passages(
        make_documents(shuffling, rows), 9, 3, suffixes_per_sort
    )
    assert_same_rows(result_df, brute_force(rows, 9))


def test_sample_data_matches_brute_force(spark, data_root):
    expected = list(brute_force(read_sample_rows(data_root), 50))
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected) / 2
    assert_same_rows(queries.repeated_passages(spark, f"{data_root}/sf0.01"), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
