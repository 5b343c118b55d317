from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from acopio.llm import queries
from acopio.llm.permutation_index import (
    TileSize,
    build_index,
    exact_search,
    load_index,
    measure_recall,
    save_index,
    search,
)
from tests.llm.support import make_documents
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbors(ids, vectors, query_ids, k=10):
    for query in np.flatnonzero(np.isin(ids, query_ids)):
        distances = np.linalg.norm(vectors - vectors[query], axis=1)
        nearest = [n for n in np.lexsort([ids, distances])[: k + 1] if n != query][:k]
        for rank, n in enumerate(nearest, 1):
            yield int(ids[query]), rank, int(ids[n]), float(distances[n])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_search_has_high_recall_and_exact_sorted_distances(
    spark, data_root, scale
):
    table = pq.read_table(f"{data_root}/{scale}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = collect_sorted_rows(
        brute_force_neighbors(ids, vectors, ids[ids % 100 == 0])
    )
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, f"{data_root}/{scale}")
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    vectors_by_id = dict(zip(ids, vectors))
    assert all(
        math.isclose(math.dist(vectors_by_id[q], vectors_by_id[v]), score)
        for q, _, v, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_tiled_search_handles_skew_and_breaks_ties_by_lowest_id(shuffling):
    ids = np.arange(900)
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors_df = make_documents(shuffling, zip(ids.tolist(), vectors.tolist()), SCHEMA)
    query_df = vectors_df.where("vec_id % 20 = 0")
    tile = TileSize(entries=64, queries=8)
    expected = list(brute_force_neighbors(ids, vectors, ids[::20]))
    assert_same_rows(exact_search(vectors_df, query_df, tile=tile), expected)

    index = build_index(vectors_df)
    assert index.entries.count() == 900
    skewed_results_df = search(index, query_df, tile=tile).where("query_id % 3 = 0")
    assert_same_rows(skewed_results_df, [row for row in expected if row[0] % 3 == 0])
    assert (
        measure_recall(index, query_df)
        > 0.95
        > measure_recall(index, query_df, probes=1)
    )


def test_recall_is_high_within_dense_cluster(spark):
    ids = np.arange(900)
    vectors = np.random.default_rng(2).normal(size=(900, 32))
    vectors[::3] = vectors[1] + vectors[::3] / 10_000
    vectors_df = make_documents(spark, zip(ids.tolist(), vectors.tolist()), SCHEMA)
    assert (
        measure_recall(build_index(vectors_df), vectors_df.where("vec_id % 30 = 0"))
        >= 0.95
    )


def test_search_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 4.0]),
        *[(2, [3.0])] * 30,
        (3, [3.0, 4.0, 12.0]),
        (None, [3.0, 4.0]),
    ]
    vectors_df = make_documents(spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    assert collect_sorted_rows(
        search(build_index(vectors_df), vectors_df.where("vec_id != 3"))
    ) == [
        (1, 1, 2, 4.0),
        (1, 2, 3, 12.0),
        (2, 1, 1, 4.0),
        (2, 2, 3, math.sqrt(160)),
    ]


@pytest.mark.parametrize("count", [0, 200])
def test_index_save_load_preserves_search_results(spark, tmp_path, count):
    vectors = np.random.default_rng(3).normal(size=(200, 8)).tolist()
    index = build_index(
        make_documents(spark, enumerate(vectors[:count]), SCHEMA), files_per_vector=2
    )
    save_index(index, str(tmp_path), "index")
    loaded = load_index(spark, f"{tmp_path}/index")
    query_df = make_documents(spark, enumerate(vectors[:5]), SCHEMA)
    actual = collect_sorted_rows(search(loaded, query_df, probes=2))
    assert actual == collect_sorted_rows(search(index, query_df, probes=2))
    assert bool(actual) == bool(count)


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = make_documents(spark, [], SCHEMA)
    single_row_df = make_documents(spark, [(1, [1.0])], SCHEMA)
    assert search(build_index(empty_df), single_row_df).collect() == []
    assert (
        search(build_index(single_row_df), empty_df).collect()
        == search(build_index(single_row_df), single_row_df).collect()
    )
