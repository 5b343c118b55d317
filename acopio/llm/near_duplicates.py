"""Near-duplicate document clustering with BagMinHash LSH and exact verification.

Texts with a matching band share a bucket. Every pair in a bucket is either verified or safely
skipped, without materializing the candidate pairs:

1. Exact duplicates are collapsed into one node.
2. Each node is verified against one hub, the best-connected node in most of its buckets. This
   resolves a near-duplicate group of any size with one comparison per member.
3. Groups that still share buckets form blocks (the ``area`` column). In a block too large for one
   task, nodes with too little overlap with other groups are pruned. This removes documents that
   only share boilerplate.
4. Each block is compared in tiles of bounded size, skipping pairs within its largest group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acopio.llm.arrays import to_list_array, get_list_offsets, slice_batches
from acopio.llm.bag_minhash import Bags, hash_bands, compute_signatures
from acopio.llm.corpus import content_hash, document_id, row_struct, text_or_empty
from acopio.operators.graph import connected_components
from acopio.operators.joins import lookup_join, salted_join, sparse_lookup_join
from acopio.operators.sizing import repartition_if_small
from acopio.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

_SEATS_PER_ROW = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    A text is represented as a bag of shingles of ``shingle_words`` lowercase words. Two texts match
    if their weighted Jaccard similarity is at least ``threshold``. With the default bands, LSH
    misses a pair at exactly 0.8 with probability 3e-6. ``tile_shingles`` and ``tile_texts``
    limit each side of a comparison tile and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_shingles: int = 500_000
    tile_texts: int = 100

    def share_of_tile(self) -> Column:
        """Return the fraction of a tile's side that a node uses, under the stricter limit."""
        return F.greatest(
            F.col("size") / self.tile_shingles, F.lit(1 / self.tile_texts)
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for every row.

    A cluster is a connected component of matching documents. Its ``class_id`` is its smallest id,
    which is marked ``kept``. A text shorter than a shingle matches only the same words, so null,
    empty and blank texts form one cluster. Duplicate rows are counted individually and get the same
    result. ``class_id`` is null only if all ids in the cluster are null.
    """
    rows, clusters = _cluster_documents(docs, similarity)
    cluster_id = F.coalesce("class_id", "doc_id")
    return lookup_join(rows, clusters, "blob", "left").select(
        "doc_id",
        cluster_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        cluster_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, even when ids tie."""
    clusters = materialize_with_cleanup(
        docs.sparkSession, lambda: _cluster_documents(docs, similarity)[1]
    )
    rows = docs.select(row_struct(), content_hash())
    singletons = sparse_lookup_join(rows, clusters.select("blob"), "blob", "left_anti")
    canonical_keys = clusters.where("names_class").select(
        F.xxhash64("class_id").alias("holder"), "blob"
    )
    keyed_rows = rows.withColumn(
        "holder", F.xxhash64(F.col("row.doc_id").cast("bigint"))
    )
    canonical = sparse_lookup_join(
        keyed_rows,
        canonical_keys,
        ["holder", "blob"],
        "left_semi",
        skew_of=canonical_keys,
    )
    return singletons.select("row.*").union(
        canonical.dropDuplicates(["blob"]).select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``(doc_id, blob)`` and a lookup from content hash to multi-row cluster."""
    lowercase_text = F.lower(F.make_valid_utf8("text")).alias("text")
    texts = repartition_if_small(docs.select(document_id(), text_or_empty()))
    texts = texts.select("doc_id", content_hash(), lowercase_text)
    schema = "doc_id long, blob binary, size long, bands array<long>"
    signatures = materialize(
        texts.mapInArrow(partial(_minhash_batches, similarity), schema)
    )

    def build_clusters() -> DataFrame:
        nodes = materialize(
            signatures.groupBy("blob", "size")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("bands").alias("bands"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        return _label_clusters(
            nodes, connected_components(_find_verified_edges(nodes, texts, similarity))
        )

    return signatures.select("doc_id", "blob"), materialize_with_cleanup(
        docs.sparkSession, build_clusters
    )


def _minhash_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        bags = Bags.of_shingles(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.bands * similarity.band_rows)
        bands = hash_bands(signatures, similarity.bands).ravel()
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(bags.sizes()))
            .append_column(
                "bands",
                to_list_array(bands, np.arange(len(batch) + 1) * similarity.bands),
            )
        )


def _find_verified_edges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to recover the similarity graph's components."""
    candidates = _find_candidates(nodes)
    threshold = similarity.threshold
    bags = _load_shingle_bags(
        texts, nodes.join(_assign_hub_tiles(candidates, similarity), "node"), similarity
    )
    hub_edges = materialize(
        _compare_in_tiles(bags.withColumn("group", F.col("node")), threshold)
    )
    grouped = candidates.join(hub_edges.toDF("node", "hub"), "node", "left")
    unresolved = _find_unresolved_nodes(
        grouped.withColumn("group", F.coalesce("hub", "node"))
    )

    block_nodes = _assign_blocks(unresolved, similarity)
    if not block_nodes.where("is_large").isEmpty():
        remaining = _assign_blocks(
            _prune_by_overlap(block_nodes.where("is_large"), bags, threshold),
            similarity,
        )
        block_nodes = block_nodes.where("NOT is_large").unionByName(remaining)
    assigned_bags = lookup_join(
        bags.drop("seats"), materialize(_assign_block_tiles(block_nodes)), "node"
    )
    return hub_edges.union(_compare_in_tiles(assigned_bags, threshold))


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with those ``buckets`` and their total size (``reach``)."""
    members = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().where("count > 1"))
    return materialize(
        salted_join(members, shared_buckets, "bucket")
        .groupBy("node", "size")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("reach"))
    )


def _assign_hub_tiles(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(node, seats)`` co-locating each node with its hub; hot hubs span many tiles."""
    members = candidates.select(
        "node", "size", "reach", F.explode("buckets").alias("bucket")
    )
    bucket_hub = F.max_by("node", F.struct("reach", "node")).alias("hub")
    bucket_hubs = materialize(members.groupBy("bucket").agg(bucket_hub))
    most_common_hub = F.mode("hub", deterministic=True).alias("hub")
    members_with_hubs = salted_join(members, bucket_hubs, "bucket")
    node_hubs = materialize(
        members_with_hubs.groupBy("node", "size").agg(most_common_hub)
    )
    width = F.ceil(F.sum(similarity.share_of_tile())).alias("width")
    hub_widths = materialize(node_hubs.groupBy("hub").agg(width))
    member_tiles = lookup_join(
        node_hubs.where("node != hub"), hub_widths, "hub"
    ).select(
        "node",
        _build_tile_assignments(
            "hub", first="pmod(hash(node), width)", count="1L", probes=False
        ),
    )
    hub_tiles = hub_widths.select(
        "hub", _build_tile_assignments("hub", first="0L", count="width", probes=True)
    )
    return (
        member_tiles.union(hub_tiles)
        .groupBy("node")
        .agg(F.collect_list("seats").alias("seats"))
    )


def _load_shingle_bags(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, seats, bag)`` by rereading and shingling one text per node."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = Bags.of_shingles(batch["text"], similarity.shingle_words)
            yield batch.drop_columns("text").append_column("bag", bags.as_sets())

    join_key = F.xxhash64("doc_id").alias("holder")
    row_count = F.count("*")
    node_lookup, node_metrics = materialize_with_metrics(
        nodes.select(join_key, F.col("blob").alias("wanted"), "node", "seats"),
        count=row_count,
    )
    matched = sparse_lookup_join(
        texts.select(join_key, "blob", "text"),
        node_lookup,
        "holder",
        skew_of=node_lookup,
    )
    matched = matched.where("blob = wanted").select("node", "seats", "text")
    schema = f"{matched.drop('text').schema.toDDL()}, bag array<long>"
    bags, bag_metrics = materialize_with_metrics(
        matched.mapInArrow(shingle_batches, schema), count=row_count
    )
    # The join only produces duplicates for rows with the same id and text.
    return (
        bags
        if bag_metrics == node_metrics
        else materialize(bags.dropDuplicates(["node"]))
    )


def _find_unresolved_nodes(grouped: DataFrame) -> DataFrame:
    """Return ``(node, size, group, buckets)``, keeping only buckets that span multiple groups."""
    members = materialize(grouped).withColumn("bucket", F.explode("buckets"))
    unresolved = salted_join(
        members, _find_multi_group_keys(members, "bucket"), "bucket"
    )
    buckets = F.collect_list("bucket").alias("buckets")
    return materialize(unresolved.groupBy("node", "size", "group").agg(buckets))


def _prune_by_overlap(
    block_nodes: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Drop nodes outside the largest group whose overlap with other groups is too low to match."""
    node_bags = lookup_join(
        bags, block_nodes.select("node", "group", "largest"), "node"
    )
    shingles = node_bags.select(
        "node", "group", "largest", F.explode("bag").alias("shingle")
    )
    probe_shingles = shingles.where("group != largest")
    shared_shingles = _find_multi_group_keys(shingles, "shingle")
    overlap_counts = (
        salted_join(probe_shingles, shared_shingles, "shingle").groupBy("node").count()
    )
    remaining = block_nodes.join(overlap_counts, "node", "left").where(
        F.expr("group = largest") | (F.col("count") / F.col("size") >= threshold)
    )
    return materialize(remaining.select("node", "size", "group", "buckets"))


def _find_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    group_bounds = rows.groupBy(key).agg(
        F.min("group").alias("lowest"), F.max("group").alias("highest")
    )
    return materialize(group_bounds.where("lowest < highest").select(key))


def _assign_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each node's block (``area``), its tile grid, and an ``is_large`` flag by shingle count.

    Groups connected by shared buckets form a block. Every cross-group edge has an endpoint outside
    the ``largest`` group, so only those nodes act as probes. The grid compares ``height``
    partitions of probes against ``width`` partitions of all nodes.
    """
    bucket_edges = nodes.select(
        F.col("group").alias("a"), F.explode("buckets").alias("b")
    )
    blocks = connected_components(bucket_edges.distinct()).selectExpr(
        "node AS group", "component AS area"
    )
    weights = nodes.groupBy("group").agg(
        F.sum("size").alias("shingles"),
        F.sum(similarity.share_of_tile()).alias("weight"),
    )
    groups = materialize(weights.join(blocks, "group"))
    grids = groups.groupBy("area").agg(
        F.max_by("group", F.struct("weight", "group")).alias("largest"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("height"),
        F.ceil(F.sum("weight")).alias("width"),
        (F.sum("shingles") > similarity.tile_shingles).alias("is_large"),
    )
    groups = materialize(
        lookup_join(groups, materialize(grids.where("height > 0")), "area")
    )
    return materialize(lookup_join(nodes, groups, "group"))


def _assign_block_tiles(block_nodes: DataFrame) -> DataFrame:
    """Assign each node to one column of tiles as a target, and each probe to one row as well."""
    column_tiles = _build_tile_assignments(
        "area", "pmod(hash(node), width)", count="height", probes=False, step="width"
    )
    row_tiles = _build_tile_assignments(
        "area", "pmod(xxhash64(node), height) * width", count="width", probes=True
    )
    assignments = (
        F.when(F.expr("group = largest"), F.array(column_tiles))
        .when(F.col("height") == 1, F.array(row_tiles))
        .otherwise(F.array(column_tiles, row_tiles))
    )
    return block_nodes.select("node", "group", assignments.alias("seats"))


def _build_tile_assignments(
    block_col: str, first: str, count: str, probes: bool, step: str = "1L"
) -> Column:
    """Build a ``seats`` struct for ``count`` evenly spaced tiles, as a probe or only a target."""
    fields = f"{block_col} AS area, {first} AS first, {step} AS step, {count} AS count"
    return F.expr(f"struct({fields}, {probes} AS probes) AS seats")


def _compare_in_tiles(assigned_bags: DataFrame, threshold: float) -> DataFrame:
    """Replicate each ``bag`` to its assigned tiles (``seats``) and return the cross-group edges.

    A bag with very many tiles is first repartitioned by tile range, so that no single task has to
    produce all its copies.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, threshold)

    def explode_tile_ranges(rows: DataFrame) -> DataFrame:
        starts = F.expr(f"explode(sequence(0L, count - 1, {_SEATS_PER_ROW}))")
        return rows.select("group", "bag", F.inline("seats")).withColumn(
            "start", starts
        )

    is_high_fanout = F.array_max("seats.count") > _SEATS_PER_ROW
    repartitioned = explode_tile_ranges(
        assigned_bags.where(is_high_fanout)
    ).repartition("group", "start")
    replica_index = F.expr(
        f"explode(sequence(start, least(start + {_SEATS_PER_ROW}, count) - 1))"
    )
    return (
        explode_tile_ranges(assigned_bags.where(~is_high_fanout))
        .union(repartitioned)
        .withColumn("nth", replica_index)
        .selectExpr("area", "first + nth * step AS tile", "group", "bag", "probes")
        .groupBy("area", "tile")
        .applyInArrow(find_edges, "a long, b long")
    )


def _find_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with all nodes in the tile and return one edge per merged group."""
    bags = tile["bag"].combine_chunks()
    offsets = get_list_offsets(bags)
    sizes = np.diff(offsets)
    shingles = bags.flatten().dictionary_encode()
    codes = shingles.indices.to_numpy().astype(np.intp)
    in_probe = np.zeros(len(shingles), bool)
    groups = tile["group"].to_numpy()
    merged_groups = groups.copy()
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        if (merged_groups == merged_groups[probe]).all():
            break
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        overlaps = np.add.reduceat(in_probe[codes], offsets[:-1], dtype=np.int32)
        in_probe[probe_codes] = False
        is_match = overlaps / (sizes + len(probe_codes) - overlaps) >= threshold
        merged_groups[np.isin(merged_groups, merged_groups[is_match])] = merged_groups[
            probe
        ]
    src, dst = np.unique(
        np.stack([groups, merged_groups])[:, groups != merged_groups], axis=1
    )
    return pa.table({"a": src, "b": dst})


def _label_clusters(nodes: DataFrame, components: DataFrame) -> DataFrame:
    members = materialize(
        nodes.drop("bands")
        .join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select(
            "blob",
            "doc_id",
            "copies",
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("blob", F.struct(F.isnull("doc_id"), "doc_id", "blob")).alias(
            "first_blob"
        ),
    )
    return lookup_join(members, materialize(clusters), "component").selectExpr(
        "blob", "class_id", "class_size", "blob = first_blob AS names_class"
    )
