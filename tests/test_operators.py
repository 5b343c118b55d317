"""Test the distributed operators against single-machine reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from acopio.operators import graph, similarity
from acopio.operators.joins import (
    lookup_join,
    sparse_lookup_join,
    with_bloom_filter_flag,
)
from acopio.operators.ordering import with_lag, with_rank, with_running_total
from acopio.operators.sizing import BROADCAST_LIMIT_SETTING, fits_broadcast
from acopio.sources.tables import local_table
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 40,000 rows, half with hot key 7 and some with a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 > 0 THEN id % 1000 END AS key"
    return spark.range(40_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, configure, skewed, how):
    configure(LARGE_INPUT_SETTINGS)
    dimension = spark.range(900).selectExpr("id AS key", "-id AS label")
    assert_same_rows(
        lookup_join(skewed, dimension, "key", how), skewed.join(dimension, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_with_small_bloom_filter_matches_plain_join(
    spark, configure, skewed, how
):
    configure({**LARGE_INPUT_SETTINGS, BROADCAST_LIMIT_SETTING: 64})
    dimension = spark.range(50).selectExpr("id AS key", "-id AS label")
    joined = sparse_lookup_join(skewed, dimension, "key", how)
    assert_same_rows(joined, skewed.join(dimension, "key", how))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged = with_bloom_filter_flag(
        spark.range(20_000), spark.range(500), "hit", words=1000
    ).where("hit")
    assert flagged.where("id < 500").count() == 500 and flagged.count() < 800


def test_salted_lookup_spreads_identical_hot_key_rows_across_partitions(
    spark, configure, skewed
):
    configure({**LARGE_INPUT_SETTINGS, "spark.sql.shuffle.partitions": 16})
    joined = lookup_join(skewed.select("key"), spark.range(1000).toDF("key"), "key")
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.2 * sum(partition_sizes.values())


def test_fits_broadcast_measures_tables_above_auto_broadcast_threshold(
    spark, configure
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": 10, BROADCAST_LIMIT_SETTING: 100_000}
    )
    assert fits_broadcast(spark.range(1000).selectExpr("id", "'short' AS text"))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("id", "repeat('long', 100) AS text")
    )
    assert not fits_broadcast(
        spark.range(1000).selectExpr("id", "sequence(1, 100) AS list")
    )


def test_ranks_match_unpartitioned_window(configure, skewed):
    configure(LARGE_INPUT_SETTINGS)
    order_by = [F.desc_nulls_last("key")]
    expected = skewed.withColumn("rank", F.rank().over(Window.orderBy(*order_by)))
    assert_same_rows(with_rank(skewed, order_by, "rank"), expected)


def test_running_totals_stay_exact_beyond_28_digits(spark, configure):
    configure(LARGE_INPUT_SETTINGS)
    amounts = [
        (n, Decimal(f"{(-1) ** (n % 3)}{'0' * 30}.{n % 100:02d}")) for n in range(500)
    ]
    df = local_table(spark, amounts, "n int, amount decimal(38,2)")
    expected = df.withColumn("total", F.sum("amount").over(Window.orderBy("n")))
    assert_same_rows(with_running_total(df, ["n"], "amount", "total"), expected)


def test_lag_matches_window_when_hot_key_spans_partitions(configure, skewed):
    configure({**LARGE_INPUT_SETTINGS, "spark.sql.shuffle.partitions": 32})
    actual = with_lag(skewed, ["key"], ["id"], before="id")
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(actual, skewed.withColumn("before", F.lag("id").over(window)))
    rows = actual.select(
        "key", "before", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in rows if row.key == 7}) > 4


def brute_force_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


@pytest.mark.parametrize("edges_per_chunk", [7, 100_000])
def test_connected_components_handles_chains_hubs_self_loops_and_duplicate_edges(
    spark, edges_per_chunk
):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(2000, n) for n in range(1000, 1200)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(130)
    ]
    edges += [(-5, -5), (2**62, 5000), (5000, 2**62)]
    rng.shuffle(edges)
    actual = graph.connected_components(
        local_table(spark, edges, "a long, b long"), edges_per_chunk
    )
    assert_same_rows(actual, brute_force_components(edges))


def test_graph_iterations_delete_superseded_scratch_tables(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "acopio.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    assert graph.connected_components(chain, edges_per_chunk=5).count() == 201
    assert len(list(tmp_path.glob("*/table-*"))) == 1
    assert graph.page_rank(chain).count() == 201
    assert len(list(tmp_path.glob("*/table-*"))) <= 5


def test_trace_to_roots_detects_roots_missing_parents_and_cycles(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        100: 404,
        101: 100,
        200: 200,
    }
    parents |= {n: 300 + (n + 1) % 5 for n in range(300, 305)} | {310: 300, 311: 310}
    parents |= {n: 3 for n in range(500, 600)}

    def trace_to_root(node):
        visited, ancestor = {node}, parents[node]
        while (
            ancestor in parents
            and ancestor not in visited
            and parents[ancestor] is not None
        ):
            visited.add(ancestor)
            ancestor = parents[ancestor]
        if ancestor in visited or ancestor not in parents:
            return (node, "cycle" if ancestor in visited else "missing", None, None)
        return (node, "root", ancestor, len(visited))

    edges = local_table(spark, parents.items(), "node long, parent long")
    expected = [
        trace_to_root(node) for node, parent in parents.items() if parent is not None
    ]
    assert_same_rows(graph.trace_to_roots(edges), expected)


def test_page_rank_is_within_one_percent_of_exact_solution(spark, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_SHARD", 40)
    edges = [(0, n) for n in range(1, 150)] + [(n, n + 1) for n in range(149, 180)]
    edges += [(181, 182), *combinations(range(183, 190), 2)]
    adjacency = np.zeros((190, 190))
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = 1
    exact = np.linalg.solve(
        np.eye(190) - 0.85 * adjacency / adjacency.sum(0), np.full(190, 0.15 / 190)
    )

    ranks = sorted(graph.page_rank(local_table(spark, edges, "a int, b int")).collect())
    assert [row.degree for row in ranks] == adjacency.sum(0).tolist()
    assert np.allclose([row.rank for row in ranks], exact, rtol=0.01, atol=0)
    assert sum(row.rank for row in ranks) == pytest.approx(1)


@pytest.mark.parametrize("crowded", [2, 1000])
def test_similar_pairs_match_brute_force_jaccard(spark, monkeypatch, crowded):
    monkeypatch.setattr(similarity, "_MEMBERS_PER_TASK", 3)
    rng = random.Random(2)
    titles = [
        "".join(rng.choices("abcdefghñ😀", k=rng.randint(4, 25))) for _ in range(120)
    ]
    texts = [f"{title} la gran orquesta del valle" for title in titles] + titles
    texts += [text + "!" for text in texts[::3]] + [
        "abab",
        "baba",
        "abc",
        "abc",
        "ab",
        "",
    ]
    trigrams = [{text[n : n + 3] for n in range(len(text) - 2)} for text in texts]
    expected = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(range(len(texts)), 2)
        if trigrams[a]
        and 5 * len(trigrams[a] & trigrams[b]) >= 4 * len(trigrams[a] | trigrams[b])
    }

    items = local_table(spark, enumerate(texts), "item int, text string")
    pairs = similarity.find_similar_pairs(items, crowded).collect()
    actual = {(a, b): score for a, b, score in pairs}
    assert len(actual) == len(pairs) and actual.items() <= expected.items()
    assert len(actual) >= 0.98 * len(expected) > 50
    assert all(pair in actual for pair, score in expected.items() if score == 1)
