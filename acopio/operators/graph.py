"""Iterative graph algorithms on edge tables.

Each pass is materialized to the shared scratch directory to truncate lineage and tolerate executor
loss. Skew from high-degree nodes is handled with partial aggregation and salted joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.operators.joins import lookup_join
from acopio.sources.scratch import materialize, materialize_with_metrics, release

_EDGES_PER_CHUNK = 500_000
_EDGES_PER_SHARD = 100_000
_STEPS_PER_PASS = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge ``(a, b)`` and its reverse in a single scan."""
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component, size)`` for each node in the undirected edges ``(a, b)``.

    A component's id is its smallest node. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node gets a pseudorandom priority and merges into the candidate with the
    lowest value. The graph shrinks by a constant factor per pass, so even a long chain needs only
    O(log n) passes. Candidates are the node, its neighbours and, to reduce the number of passes,
    all nodes reachable from it within one chunk of edges.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    merges = []
    edges, metrics = materialize_with_metrics(
        edges.select("a", "b"), edges=F.count("*")
    )
    while metrics["edges"] or not merges:
        seed, num_chunks = len(merges), max(
            1, math.ceil(metrics["edges"] / edges_per_chunk)
        )
        leaders = (
            edges.coalesce(num_chunks)
            .withColumns(
                {
                    f"lot_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
                    for endpoint in "ab"
                }
            )
            .mapInArrow(
                partial(_min_labels_per_chunk, edges_per_chunk),
                f"node {node_type}, lot bigint, leader {node_type}",
            )
        )
        if num_chunks == 1:
            merges.append(materialize(leaders.drop("lot")))
            break
        merge_df = materialize(
            leaders.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))
        )
        merges.append(merge_df)
        src_mapped_df = lookup_join(edges, merge_df.toDF("a", "new_a"), "a")
        mapped_df = lookup_join(
            src_mapped_df, merge_df.toDF("b", "new_b"), "b", skew_of=edges
        )
        contracted_df, metrics = materialize_with_metrics(
            mapped_df.where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct(),
            edges=F.count("*"),
        )
        release(edges)
        edges = contracted_df
    release(edges)

    members = _resolve_merges(merges)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components, "leader").select(
        "node", "component", "size"
    )


def _min_labels_per_chunk(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest priority value in its chunk-local component."""
    for chunk in _iter_chunks(batches, chunk_size):
        endpoints = pa.concat_arrays(
            [*chunk["a"].chunks, *chunk["b"].chunks]
        ).dictionary_encode()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[endpoints.indices] = np.concatenate([chunk["lot_a"], chunk["lot_b"]])
        priority_order = np.argsort(priorities)
        a, b = np.argsort(priority_order)[endpoints.indices].reshape(2, -1)
        leader = np.arange(len(priorities))
        while len(a):
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(leader, leader[leader]):
                leader = leader[leader]
            is_unmerged = leader[a] != leader[b]
            a = leader[a[is_unmerged]]
            b = leader[b[is_unmerged]]
        nodes = endpoints.dictionary.take(priority_order)
        columns = {
            "node": nodes,
            "lot": priorities[priority_order[leader]],
            "leader": nodes.take(leader),
        }
        yield pa.record_batch(columns)


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup a task's record batches into tables of at most ``size`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        while buffered_rows >= size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
            buffered_rows = buffered_rows - size
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Map each original node to its final leader, composing the merge tables smallest first."""
    resolved_df = merges[-1]
    for merge_df in reversed(merges[:-1]):
        joined_df = lookup_join(
            merge_df, resolved_df.toDF("leader", "later"), "leader", "left"
        )
        composed_df = materialize(
            joined_df.selectExpr("node", "coalesce(later, leader) AS leader")
        )
        release(merge_df, resolved_df)
        resolved_df = composed_df
    return resolved_df


def trace_to_roots(links: DataFrame) -> DataFrame:
    """Follow ``(node, parent)`` links to the root for every node that has a parent.

    Returns ``(node, ending, root, depth)``. ``ending`` is ``root``, ``missing`` (an ancestor is not
    in the table) or ``cycle``. The root and depth are null in the last two cases.

    Uses pointer jumping, which doubles the distance covered on each pass. The shortest unresolved
    acyclic path always resolves in the next pass, so if a pass resolves nothing, only cycles
    remain. ``links`` is read twice.
    """
    parents = links.selectExpr("node AS ancestor", "parent IS NULL AS is_root")
    children = links.where("parent IS NOT NULL").selectExpr(
        "node", "parent AS ancestor"
    )
    paths = lookup_join(children, parents, "ancestor", "left").selectExpr(
        "node",
        "ancestor",
        "1L AS depth",
        "CASE WHEN is_root THEN 'root' WHEN is_root IS NULL THEN 'missing' END AS ending",
    )
    resolved_paths: list[DataFrame] = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths, walks=F.count("*"), ended=F.count("ending")
        )
        all_paths = reduce(DataFrame.unionByName, resolved_paths, paths)
        if metrics["ended"] in (0, metrics["walks"]):
            break
        resolved_paths.append(paths.where("ending IS NOT NULL"))
        ancestor_paths = all_paths.toDF(
            "ancestor", "further", "further_depth", "further_ending"
        )
        paths = lookup_join(
            paths.where("ending IS NULL"), ancestor_paths, "ancestor"
        ).selectExpr(
            "node",
            "further AS ancestor",
            "depth + further_depth AS depth",
            "further_ending AS ending",
        )
    return all_paths.selectExpr(
        "node",
        "coalesce(ending, 'cycle') AS ending",
        "IF(ending = 'root', ancestor, NULL) AS root",
        "IF(ending = 'root', depth, NULL) AS depth",
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``(node, degree, rank)`` for distinct undirected edges ``(a, b)``; ranks sum to 1.

    Iterates until the residuals, scaled by the restart term or by node degree, guarantee that each
    rank's relative error is within ``tolerance``. An undirected graph has a real spectrum, so
    Chebyshev acceleration applies and needs about a third as many steps as power iteration.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    degrees, graph_metrics = materialize_with_metrics(
        directed_edges.groupBy("a").agg(F.count("*").alias("degree")),
        nodes=F.count("*"),
        mean_degree=F.avg("degree"),
    )
    # Shard the edges of high-degree nodes. A self-loop carries each node's own state forward, so
    # each step reads the state once and the query plan grows linearly with the number of steps.
    num_shards_sql = f"CAST(ceil(degree / {_EDGES_PER_SHARD}) AS int)"
    sharded_edges = materialize(
        lookup_join(directed_edges, degrees, "a")
        .selectExpr("a", f"pmod(hash(b), {num_shards_sql}) AS shard", "b")
        .unionByName(degrees.selectExpr("a", "0 AS shard", "a AS b"))
    )

    def update_ranks(state: DataFrame, weight: float) -> DataFrame:
        replicated_df = state.withColumn(
            "shard", F.expr(f"explode(sequence(0, {num_shards_sql} - 1))")
        )
        aggregated_df = (
            sharded_edges.join(replicated_df.hint("shuffle_hash"), ["a", "shard"])
            .groupBy("b")
            .agg(
                F.expr(
                    f"{1 - damping}D + {damping}D * sum(IF(a = b, 0, rank / degree)) AS plain"
                ),
                *(
                    F.expr(f"max(IF(a = b, {c}, NULL)) AS {c}")
                    for c in ("degree", "rank", "older")
                ),
            )
        )
        return aggregated_df.selectExpr(
            "b AS a",
            "degree",
            f"older + {weight}D * (plain - older) AS rank",
            "rank AS older",
            "plain",
        )

    # Ranks are scaled to a mean of 1 until the final normalisation.
    initial_rank_sql = (
        f"{1 - damping}D + {damping}D * degree / {graph_metrics['mean_degree'] or 1}D"
    )
    state = degrees.selectExpr(
        "*", *(f"{initial_rank_sql} AS {c}" for c in ("rank", "older", "plain"))
    )
    error_bound = F.expr(
        "least(max(abs(plain - older)), "
        "max(abs(plain - older) / degree) * max(degree / abs(plain)))"
    ) / (1 - damping)
    weights = _chebyshev_weights(damping)
    error = 1.0 if graph_metrics["nodes"] else 0.0
    previous_states: list[DataFrame] = []
    while error > tolerance / (1 + tolerance):
        for _ in range(_STEPS_PER_PASS):
            state = update_ranks(state, next(weights))
        state, pass_metrics = materialize_with_metrics(state, error=error_bound)
        release(*previous_states)
        previous_states = [state]
        error = pass_metrics["error"]
    return state.selectExpr(
        "a AS node", "degree", f"plain / {max(graph_metrics['nodes'], 1)} AS rank"
    )


def _chebyshev_weights(radius: float) -> Iterator[float]:
    """Yield Chebyshev weights for an iteration whose eigenvalues lie within ``±radius``."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - radius**2 * weight / 4)
        yield weight
