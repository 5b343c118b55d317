"""Approximate nearest neighbours using a permutation index (Chávez et al., 2008; Amato et al., 2014).

Each vector is represented by its nearest pivots, ordered by distance, and is added to the inverted
files of the first few. A query probes only the inverted files of its own nearest pivots, ranks
their entries by the Spearman footrule distance between the permutations, and computes exact
distances for the top candidates.

Input rows have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or if its
vector is null, zero or has a null or non-finite component. Shorter vectors are zero-padded. Other
columns are ignored, and the result is empty if there are no entries or no queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acopio.llm.arrays import (
    to_list_array,
    mark_run_starts,
    get_list_offsets,
    get_parent_indices,
    concat_ranges,
)
from acopio.operators.sizing import repartition_if_small
from acopio.sources.outputs import replacing
from acopio.sources.scratch import materialize, scratch_scope

MAX_PIVOTS = 2**15
_DISTANCES_PER_BATCH = 2**21
# Permutations within this fraction of the maximum footrule distance are treated as equivalent.
_SIMILARITY_TOLERANCE = 0.1


class PermutationIndex(NamedTuple):
    """The pivots and a ``(vec_id, embedding, permutation)`` DataFrame of all valid vectors."""

    pivots: np.ndarray
    entries: DataFrame
    files_per_vector: int


class TileSize(NamedTuple):
    """Upper bounds on the average number of entries and queries compared in one tile."""

    entries: int = 8192
    queries: int = 1024


def build_index(
    vectors: DataFrame,
    pivots: int | None = None,
    prefix: int = 48,
    files_per_vector: int = 4,
) -> PermutationIndex:
    """Index every valid vector by its ``prefix`` nearest pivots.

    Pivots are sampled from the vectors. Their number defaults to four times the square root of the
    vector count, capped at ``MAX_PIVOTS``. No other training is needed.
    """
    valid_df = _filter_valid_vectors(vectors)
    num_vectors = valid_df.count()
    num_pivots = pivots or min(MAX_PIVOTS, math.ceil(4 * math.sqrt(num_vectors)))
    # Downsample by id first so that each task does not have to send ``num_pivots`` rows.
    candidates_df = valid_df.where(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(num_vectors, 1))) < 4 * num_pivots
    )
    candidates_df = valid_df if candidates_df.isEmpty() else candidates_df
    sample_df = (
        candidates_df.select("embedding")
        .distinct()
        .orderBy(F.xxhash64("embedding"))
        .limit(num_pivots)
    )
    pivot_matrix = _to_matrix(sample_df.toArrow()["embedding"].combine_chunks())
    return PermutationIndex(
        pivot_matrix,
        _with_permutation(valid_df, pivot_matrix, prefix),
        files_per_vector,
    )


def save_index(index: PermutationIndex, parent: str, name: str) -> None:
    """Write an index as the Parquet tables ``pivots`` and ``entries`` in ``parent/name``."""
    spark, (num_pivots, width) = index.entries.sparkSession, index.pivots.shape
    pivots = pa.table(
        {
            "number": np.arange(num_pivots),
            "embedding": to_list_array(
                index.pivots.ravel(), np.arange(num_pivots + 1) * width
            ),
            "files_per_vector": np.full(num_pivots, index.files_per_vector),
        }
    )
    with replacing(spark, parent, name) as staging_path:
        spark.createDataFrame(pivots).write.parquet(f"{staging_path}/pivots")
        index.entries.write.parquet(f"{staging_path}/entries")


def load_index(spark: SparkSession, path: str) -> PermutationIndex:
    """Load an index written by ``save_index``. Only the pivots are read eagerly."""
    pivots = spark.read.parquet(f"{path}/pivots").toArrow().sort_by("number")
    return PermutationIndex(
        _to_matrix(pivots["embedding"].combine_chunks()),
        spark.read.parquet(f"{path}/entries"),
        max(pivots["files_per_vector"].to_pylist(), default=1),
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    probes: int | None = None,
    shortlist: float = 0.25,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return each valid query's approximate top ``k`` as ``(query_id, rank, vec_id, score)``.

    ``score`` is the Euclidean distance in double precision. Ties go to the smaller id, duplicate
    rows count once, and entries with the same id as the query are excluded.

    Each query scans ``probes`` inverted files, by default five times the square root of the file
    count, so the fraction scanned falls as the index grows. Exact distances are computed for the
    top ``shortlist`` fraction of each file, and at least ``2 * k`` entries. The defaults keep
    recall above 0.9 on unstructured vectors; clustered vectors need far fewer probes.
    """
    probes = probes or math.ceil(5 * math.sqrt(len(index.pivots)))
    indexed_queries_df = _with_permutation(
        _filter_valid_vectors(queries), index.pivots, 2 * probes
    )

    def explode_postings(df: DataFrame, num_files: int) -> DataFrame:
        return df.withColumn("file", F.explode(F.slice("permutation", 1, num_files)))

    select_candidates = partial(
        _select_by_footrule, len(index.pivots), shortlist, 2 * k
    )
    postings_df = explode_postings(index.entries, index.files_per_vector)
    return _find_nearest_in_files(
        postings_df,
        explode_postings(indexed_queries_df, probes),
        select_candidates,
        k,
        tile,
    )


def exact_search(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tile: TileSize = TileSize()
) -> DataFrame:
    """Compute the ground truth for ``search`` with a tiled brute-force search."""

    def select_all(entries: pa.Table, query_table: pa.Table) -> Iterator[np.ndarray]:
        return (np.arange(len(entries)) for _ in range(len(query_table)))

    input_dfs = (
        _filter_valid_vectors(df).withColumn("file", F.lit(0))
        for df in (vectors, queries)
    )
    return _find_nearest_in_files(*input_dfs, select_all, k, tile)


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int = 10, **options
) -> float:
    """Return recall@k of ``search`` with ``options``, or 1 if there are no true neighbours."""
    with scratch_scope(queries.sparkSession):
        join_keys = ["query_id", "vec_id"]
        retrieved_df = search(index, queries, k, **options).select(
            *join_keys, F.lit(1).alias("hit")
        )
        ground_truth_df = exact_search(index.entries, queries, k).join(
            retrieved_df, join_keys, "left"
        )
        num_hits, num_expected = ground_truth_df.agg(
            F.count("hit"), F.count("*")
        ).first()
    return num_hits / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _to_matrix(
    list_array: pa.Array, min_width: int = 0, kind: type = np.float64
) -> np.ndarray:
    lengths = np.diff(get_list_offsets(list_array))
    matrix = np.zeros((len(list_array), lengths.max(initial=min_width)), kind)
    matrix[get_parent_indices(lengths), concat_ranges(0, lengths)] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _with_permutation(vectors: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    schema = StructType(
        [*vectors.schema, *StructType.fromDDL("permutation array<int>")]
    )
    return materialize(
        repartition_if_small(vectors).mapInArrow(
            partial(_compute_permutations, broadcast_pivots, prefix), schema
        )
    )


def _compute_permutations(
    shipped: Broadcast[np.ndarray], prefix: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = shipped.value
    (num_pivots, width), half_squared_norms = pivots.shape, (pivots**2).sum(axis=1) / 2
    prefix = min(prefix, num_pivots)
    chunk_size = max(1, _DISTANCES_PER_BATCH // max(num_pivots, 1))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            distance_scores = (
                half_squared_norms
                - _to_matrix(chunk["embedding"], width)[:, :width] @ pivots.T
            )
            nearest = np.argpartition(distance_scores, prefix - 1, axis=1)[:, :prefix]
            order = np.argsort(
                np.take_along_axis(distance_scores, nearest, axis=1), axis=1
            )
            nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            offsets = np.arange(len(chunk) + 1) * prefix
            yield chunk.append_column(
                "permutation", to_list_array(nearest.ravel(), offsets)
            )


def _select_by_footrule(
    pivots: int, share: float, fewest: int, entries: pa.Table, queries: pa.Table
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of the entries with the smallest footrule distance.

    The footrule cannot distinguish the members of a tight cluster, so all of them are included.
    """
    permutations = _to_matrix(entries["permutation"].combine_chunks(), kind=np.intp)
    entry_ranks = np.arange(permutations.shape[1], dtype=np.int32)
    shortlist_size = max(fewest, math.ceil(share * len(entries)))
    for query_permutation in _to_matrix(
        queries["permutation"].combine_chunks(), kind=np.intp
    ):
        query_ranks = np.full(pivots, len(query_permutation), np.int32)
        query_ranks[query_permutation] = np.arange(len(query_permutation))
        footrule = np.abs(query_ranks[permutations] - entry_ranks).sum(axis=1)
        num_similar = np.count_nonzero(
            footrule
            <= _SIMILARITY_TOLERANCE * len(query_permutation) * len(entry_ranks)
        )
        yield np.argsort(footrule, kind="stable")[: max(shortlist_size, num_similar)]


def _find_nearest_in_files(
    entries: DataFrame,
    queries: DataFrame,
    select_candidates: Callable,
    k: int,
    tile: TileSize,
) -> DataFrame:
    """Group entries and queries by inverted file, and return each query's top ``k`` across files.

    A file with many entries or queries is split into a grid of tiles. The grid sizes are small
    enough to broadcast, at one row per pivot.
    """
    combined_df = entries.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )
    grid_sizes_df = combined_df.groupBy("file").agg(
        F.expr(f"ceil(count_if(NOT is_query) / {tile.entries}) AS segments"),
        F.expr(f"ceil(count_if(is_query) / {tile.queries}) AS blocks"),
    )

    def assign_buckets(count_col: str, is_partitioned: Column) -> Column:
        hash_bucket = F.array(F.pmod(F.hash("vec_id"), count_col))
        all_buckets = F.expr(f"sequence(0, {count_col} - 1)")
        return F.explode(F.when(is_partitioned, hash_bucket).otherwise(all_buckets))

    def search_tile(table: pa.Table) -> pa.Table:
        return _find_nearest_in_tile(table, select_candidates, k)

    neighbours_df = (
        combined_df.join(
            F.broadcast(grid_sizes_df.where("segments > 0 AND blocks > 0")), "file"
        )
        .withColumn("segment", assign_buckets("segments", ~F.col("is_query")))
        .withColumn("block", assign_buckets("blocks", F.col("is_query")))
        .drop("segments", "blocks")
        .groupBy("file", "segment", "block")
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
    )
    # An entry found in several files has the same score in each, so duplicates share a dense rank.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = neighbours_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(F.col("rank") <= k).distinct()


def _find_nearest_in_tile(
    table: pa.Table, select_candidates: Callable, k: int
) -> pa.Table:
    table = table.sort_by([("is_query", "ascending"), ("vec_id", "ascending")])
    ids = table["vec_id"].to_numpy()
    is_query = table["is_query"].to_numpy()
    vectors = _to_matrix(table["embedding"].combine_chunks())
    is_distinct = mark_run_starts(is_query, ids)
    is_distinct[1:] |= (vectors[1:] != vectors[:-1]).any(axis=1)
    entry_indices = np.flatnonzero(is_distinct & ~is_query)
    query_indices = np.flatnonzero(is_distinct & is_query)
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_index, candidates in zip(
        query_indices,
        select_candidates(table.take(entry_indices), table.take(query_indices)),
    ):
        candidates = entry_indices[candidates]
        candidates = candidates[ids[candidates] != ids[query_index]]
        # Sum sequentially so that zero-padding cannot change the floating-point result.
        distances = np.sqrt(
            np.cumsum((vectors[candidates] - vectors[query_index]) ** 2, axis=1)[:, -1]
        )
        top_k = np.lexsort([ids[candidates], distances])[:k]
        results.append(
            (
                np.full(len(top_k), ids[query_index]),
                ids[candidates[top_k]],
                distances[top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
