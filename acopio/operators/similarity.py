"""Similarity self-join on character trigram sets, avoiding an all-pairs comparison.

MinHash LSH generates candidate pairs, which are then verified with exact Jaccard similarity.
With 26 bands of 7 hashes, the false negative rate is 0.2% at a similarity of 0.8, 0.004% at 0.85,
and zero for identical sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.operators.joins import lookup_join
from acopio.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = Fraction(4, 5)
_BANDS = 26
_HASHES_PER_BAND = 7
_MAX_BUCKET_SIZE = 32
_MEMBERS_PER_TASK = 1000


def _encode_trigrams(texts: pa.Array) -> pa.Array:
    """Losslessly encode each text's trigrams as integers. Texts need at least three characters."""
    lengths = pc.utf8_length(texts).to_numpy()
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    codes = codes.astype(np.int64)
    start_mask = np.ones(len(codes), bool)
    start_mask[np.cumsum(lengths)[:, None] - [1, 2]] = False
    trigrams = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[start_mask[:-2]]
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths - 2)), trigrams)


def _band_keys(sets: pa.Array) -> pa.Array:
    """Compute one LSH bucket key per band for each non-empty list of integers.

    The integers are bit-mixed once, then permuted by multiplying by odd numbers. A band's key is
    the sum of the list's minimum values under each of the band's permutations.
    """
    trigrams = sets.flatten().to_numpy().view(np.uint64)
    sizes = sets.value_lengths().to_numpy()
    set_offsets = np.cumsum(sizes) - sizes
    multipliers = (
        np.random.default_rng(0).integers(
            0, 2**64, (_BANDS + 1, _HASHES_PER_BAND), np.uint64
        )
        | 1
    )
    for multiplier in multipliers[-1, :3]:
        trigrams = (trigrams ^ trigrams >> 29) * multiplier
    keys = np.zeros((len(sets), _BANDS), np.uint64)
    for band in range(_BANDS):
        for multiplier in multipliers[band]:
            keys[:, band] += np.minimum.reduceat(trigrams * multiplier, set_offsets)
    key_offsets = np.arange(0, keys.size + 1, _BANDS, dtype=np.int32)
    return pa.ListArray.from_arrays(key_offsets, keys.view(np.int64).ravel())


def find_similar_pairs(
    items: DataFrame, max_bucket_size: int = _MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``(a, b, similarity)`` for pairs of ``(item, text)`` rows that meet ``THRESHOLD``.

    Each pair has ``a < b``. Buckets larger than ``max_bucket_size`` are split by prefix filtering
    before candidate generation, which preserves all of their similar pairs.
    """
    trigrams = F.arrow_udf(_encode_trigrams, "array<bigint>")("text")
    items = materialize(
        items.where("length(text) >= 3")
        .select("item", F.array_distinct(trigrams).alias("grams"))
        .withColumn("buckets", F.arrow_udf(_band_keys, "array<bigint>")("grams"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    members, largest_size = _drop_singleton_buckets(
        items.select("id", F.explode("buckets").alias("bucket"))
    )
    if largest_size > max_bucket_size:
        rebucketed, _ = _drop_singleton_buckets(
            _split_buckets_by_prefix(
                members.where(F.col("size") > max_bucket_size), items
            )
        )
        members = members.where(F.col("size") <= max_bucket_size).unionByName(
            rebucketed
        )

    candidates = pairs = materialize(_generate_candidate_pairs(members))
    for side in ("a", "b"):
        sets = items.selectExpr(
            *(f"{name} AS {name}_{side}" for name in ("id", "item", "grams"))
        )
        pairs = lookup_join(pairs, sets, f"id_{side}", skew_of=candidates)
    overlap = "size(array_intersect(grams_a, grams_b))"
    total_size = "(size(grams_a) + size(grams_b))"
    # overlap / (total_size - overlap) >= THRESHOLD, in integers with one intersection per pair.
    size_factor = THRESHOLD.numerator
    overlap_factor = THRESHOLD.numerator + THRESHOLD.denominator
    return pairs.where(
        f"{overlap_factor} * {overlap} >= {size_factor} * {total_size}"
    ).selectExpr(
        "least(item_a, item_b) AS a",
        "greatest(item_a, item_b) AS b",
        f"{overlap} / ({total_size} - {overlap}) AS similarity",
    )


def _drop_singleton_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return members of non-singleton buckets with their bucket ``size``, and the maximum size."""
    bucket_sizes, metrics = materialize_with_metrics(
        members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"),
        largest=F.max("size"),
    )
    return lookup_join(members, bucket_sizes, "bucket"), metrics["largest"] or 0


def _split_buckets_by_prefix(members: DataFrame, items: DataFrame) -> DataFrame:
    """Split buckets by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    Two sets that meet the threshold share a trigram among the least frequent 20% of each.
    Frequency is counted per bucket, so the trigrams that made the bucket oversized, such as those
    of a long artist name, sort last.
    """
    trigrams = materialize(
        lookup_join(members, items.select("id", "grams"), "id").selectExpr(
            "bucket", "id", "explode(grams) AS gram"
        )
    )
    counts = materialize(trigrams.groupBy("bucket", "gram").count())
    trigrams_with_counts = lookup_join(trigrams, counts, ["bucket", "gram"])
    prefix = f"slice(ranked, 1, size(ranked) - int(ceil({float(THRESHOLD)} * size(ranked))) + 1)"
    return materialize(
        trigrams_with_counts.groupBy("bucket", "id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("ranked"))
        .selectExpr("bucket", "id", f"inline({prefix})")
        .selectExpr("id", "xxhash64(bucket, gram) AS bucket")
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return distinct ``(id_a, id_b)`` pairs sharing a bucket, salting large buckets for skew."""
    num_salts = f"ceil(size / {_MEMBERS_PER_TASK})"
    salted = members.selectExpr(
        "bucket", f"pmod(xxhash64(id), {num_salts}) AS piece", "id AS id_a"
    )
    all_salts = f"explode(sequence(0L, {num_salts} - 1)) AS piece"
    replicated = members.selectExpr("bucket", all_salts, "id AS id_b")
    return (
        replicated.join(salted.hint("shuffle_hash"), ["bucket", "piece"])
        .where("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
