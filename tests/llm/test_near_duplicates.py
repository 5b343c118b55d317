from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from acopio.llm import queries
from acopio.llm.arrays import mix64, get_parent_indices
from acopio.llm.bag_minhash import Bags, compute_signatures
from acopio.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    make_documents,
    replace_words,
    collect_texts,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def brute_force_clusters(rows):
    """Cluster rows by the exact weighted Jaccard similarity of all pairs sharing a shingle."""
    bags, rows_by_shingle = [], defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = (text or "").lower().encode().split()
        bags.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
        for shingle in bags[-1]:
            rows_by_shingle[shingle].append(row_index)
    labels = np.arange(len(rows))
    for a, b in {
        pair
        for indices in rows_by_shingle.values()
        for pair in combinations(indices, 2)
    }:
        overlap = sum(
            min(bags[a][s], bags[b][s]) for s in bags[a].keys() & bags[b].keys()
        )
        if 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap):
            labels[labels == labels[a]] = labels[b]
    return [[rows[n] for n in np.flatnonzero(labels == label)] for label in set(labels)]


def min_doc_id(members):
    return min((i for i, _ in members if i is not None), default=None)


def expected_rows(rows):
    return [
        (i, min_doc_id(members), len(members), i == min_doc_id(members))
        for members in brute_force_clusters(rows)
        for i, _ in members
    ]


def make_bags(*weights):
    elements = np.concatenate([np.flatnonzero(bag) for bag in weights]).astype(
        np.uint64
    )
    counts = np.array([np.count_nonzero(bag) for bag in weights])
    flat_weights = np.concatenate(weights)
    return Bags(
        len(weights),
        get_parent_indices(counts),
        mix64(elements + 1),
        flat_weights[flat_weights > 0],
    )


@pytest.mark.parametrize(
    "a, b",
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1], [2]),
        ([3], [4]),
        ([5], [7]),
        ([70_001], [100_000]),
        ([3, 20, 0, 1], [30, 7, 9, 1]),
        ([1, 0], [0, 1]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    size = 20_000
    jaccard = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    sig_a, sig_b = compute_signatures(make_bags(a, b), size)
    assert abs(np.mean(sig_a == sig_b) - jaccard) <= 4 * np.sqrt(
        jaccard * (1 - jaccard) / size
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "",
        "two words",
        "spam and eggs " * 700,
        random_text(1, 50_000),
        random_text(2, 30),
    ]
    batch_signatures = compute_signatures(Bags.of_shingles(pa.array(texts), 5), 160)
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            compute_signatures(Bags.of_shingles(pa.array([text]), 5), 160)[0], signature
        )


def test_sample_data_matches_brute_force(spark, data_root):
    expected = expected_rows(read_sample_rows(data_root))
    assert_same_rows(queries.near_duplicates(spark, f"{data_root}/sf0.01"), expected)


def test_skewed_groups_chains_and_boilerplate_match_brute_force(shuffling, monkeypatch):
    monkeypatch.setattr("acopio.llm.near_duplicates._SEATS_PER_ROW", 2)
    rng = random.Random(3)
    base = random_text(1, 130)
    boilerplate = random_text(2, 100)
    chain_words = random_text(3, 400).split()
    texts = [
        *[random_text(4, 40)] * 150,
        *(replace_words(base, rng.randrange(130)) for _ in range(60)),
        # Pairs of these fall below the similarity threshold unless their edits are close together.
        *(replace_words(base, *rng.sample(range(130), 4)) for _ in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{boilerplate} {random_text(100 + n, rng.randint(8, 40))}"
            for n in range(100)
        ),
        *("buy now or never again " * repeats for repeats in (10, 12, 20, 100)),
        *(random_text(5, num_words).upper() for num_words in (44, 54, 68)),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    clusters_df = cluster_near_duplicates(
        make_documents(shuffling, rows), SimilarityConfig(tile_shingles=4000)
    )
    assert_same_rows(clusters_df, expected_rows(rows))


def test_keeps_exactly_one_row_per_cluster(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (3, replace_words(text, 9)),
        (3, replace_words(text, 90)),
        (None, text),
        *edge_case_rows(),
    ]
    docs = make_documents(spark, rows)
    deduplicated = collect_texts(drop_near_duplicates(docs), docs)
    clusters = brute_force_clusters(rows)
    assert len(deduplicated) == len(clusters)
    for members in clusters:
        assert [row[0] for row in deduplicated if row in members] == [
            min_doc_id(members)
        ]


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert cluster_near_duplicates(docs).collect() == []
    assert collect_texts(drop_near_duplicates(docs), docs) == []
