"""Deduplicate repeated passages using a word-level sparse suffix array.

A window is ``min_words`` consecutive words, and a head is an n-gram of ``head_words`` words. Each
window selects its head with the lowest hash, the minimiser (Roberts et al., 2004). The selection
depends only on the window's words, so identical windows select the same offset, and only suffixes
that start at a minimiser need to be kept: about one in eleven by default.

These suffixes are sorted, adjacent suffixes are compared, and head matches are extended left and
right as far as whole windows match. Matches from consecutive suffixes overlap, so together they
cover a repeated passage of any length. Heads are compared by 64-bit hashes, and the surrounding
words by 32-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.llm.arrays import (
    Words,
    to_list_array,
    mark_run_starts,
    hash_ngrams,
    get_list_offsets,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    slice_batches,
    reduce_sliding_windows,
)
from acopio.llm.corpus import document_id, text_or_empty
from acopio.operators.joins import salted_join, sparse_lookup_join
from acopio.operators.sizing import repartition_if_small
from acopio.sources.scratch import materialize, materialize_with_metrics

_DOC_KEY_SCHEMA = "doc bigint, version int"
_SUFFIXES_SCHEMA = (
    f"{_DOC_KEY_SCHEMA}, position int, head bigint, before array<int>, after array<int>"
)
_MATCHES_SCHEMA = f"{_DOC_KEY_SCHEMA}, start int, end int, is_later boolean"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, repeated_words bigint, removed_words bigint, "
    "passages array<struct<start: int, end: int>>, text string"
)
_MIN_HOT_KEY_COUNT = 256


@dataclass(frozen=True)
class _WindowConfig:
    window: int
    head: int

    @property
    def reach(self) -> int:
        """The number of words in a window, excluding its head."""
        return self.window - self.head


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    head_words: int = 30,
    suffixes_per_sort: int = 100_000,
) -> DataFrame:
    """Find every repeated sequence of ``min_words`` words, and keep only its first occurrence.

    Words are split on ASCII whitespace and compared exactly. Occurrences, including those within
    one document, are ordered by id and position. Returns for every row:

    - ``doc_id`` and ``n_words``;
    - ``passages``, the maximal spans covered by repeated sequences, as zero-based, end-exclusive
      word offsets, and ``repeated_words``, their total length;
    - ``text`` without the sequences that occurred earlier, and ``removed_words``.

    Null text is treated as empty. Rows with the same id and text count as one occurrence and get
    the same result. A hash of the text orders different texts that share an id, and is the fallback
    for a null id. Texts are never truncated. Other columns are ignored, and empty input returns no
    rows.

    Suffixes with the same head are sorted in one task, unless their count exceeds
    ``suffixes_per_sort`` or the average per partition. Such hot keys are matched on whole windows
    instead, using an aggregation that gives the same result.
    """
    if not 0 < head_words < min_words:
        raise ValueError("head_words must be at least 1 and less than min_words")
    shape = _WindowConfig(min_words, head_words)
    texts_df = repartition_if_small(
        docs.select(document_id(), text_or_empty())
    ).withColumns(
        {"doc": F.coalesce("doc_id", F.xxhash64("text")), "version": F.hash("text")}
    )
    heads_df = materialize(
        texts_df.mapInArrow(partial(_extract_heads, shape), "doc bigint, head bigint")
    )
    duplicate_heads_df, metrics = materialize_with_metrics(
        heads_df.groupBy("head").count().where("count > 1"),
        suffixes=F.sum("count"),
        most=F.max("count"),
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_threshold = min(
        suffixes_per_sort,
        max((metrics["suffixes"] or 0) // num_partitions, _MIN_HOT_KEY_COUNT),
    )

    def collect_heads_by_doc(selected_heads_df: DataFrame) -> DataFrame:
        matched_df = salted_join(
            heads_df,
            selected_heads_df.select("head"),
            "head",
            "left_semi",
            deal_by=["doc"],
        )
        return matched_df.groupBy("doc").agg(F.collect_set("head").alias("heads"))

    # A suffix with a unique head cannot match another, so it is excluded from the sort.
    # This join and the final join share one plan, so Spark shuffles the texts only once.
    matches_df = (
        texts_df.join(
            collect_heads_by_doc(
                duplicate_heads_df.where(F.col("count") <= hot_key_threshold)
            ),
            "doc",
        )
        .mapInArrow(partial(_extract_suffixes, shape), _SUFFIXES_SCHEMA)
        .repartition("head")
        .sortWithinPartitions("head", "doc", "version", "position")
        .mapInArrow(partial(_match_neighbours, shape), _MATCHES_SCHEMA)
    )
    if (metrics["most"] or 0) > hot_key_threshold:
        hot_heads_df = materialize(
            collect_heads_by_doc(
                duplicate_heads_df.where(F.col("count") > hot_key_threshold)
            )
        )
        hot_key_docs_df = sparse_lookup_join(
            texts_df, hot_heads_df, "doc", skew_of=hot_heads_df
        )
        matches_df = matches_df.unionByName(_match_windows(hot_key_docs_df, shape))

    matches_agg = F.collect_list(F.struct("start", "end", "is_later", "version")).alias(
        "matches"
    )
    same_version_matches = F.filter(
        "matches", lambda match: match["version"] == F.col("version")
    )
    return (
        texts_df.join(matches_df.groupBy("doc").agg(matches_agg), "doc", "left")
        .withColumn("matches", same_version_matches)
        .mapInArrow(_remove_passages, _RESULT_SCHEMA)
    )


class _Minimisers(NamedTuple):
    """Each sampled suffix's text index, first word and head, and the windows that selected it.

    Word indices are global across all texts, and a window is identified by its first word.
    """

    text: np.ndarray
    word: np.ndarray
    head: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, offsets: np.ndarray, shape: _WindowConfig
    ) -> _Minimisers:
        heads = hash_ngrams(hashes, shape.head)
        sort_keys = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
        window_counts = np.maximum(np.diff(offsets) - shape.window + 1, 0)
        window_starts = concat_ranges(offsets[:-1], window_counts)
        min_positions = reduce_sliding_windows(sort_keys, shape.reach + 1, np.minimum)[
            window_starts
        ].astype(np.uint32)
        run_starts = np.flatnonzero(mark_run_starts(min_positions))
        word_indices = min_positions[run_starts].astype(np.int64)
        run_lengths = np.diff(run_starts, append=len(min_positions))
        return cls(
            get_parent_indices(window_counts)[run_starts],
            word_indices,
            heads[word_indices].view(np.int64),
            window_starts[run_starts],
            run_lengths,
        )

    def among(self, heads: pa.Array) -> _Minimisers:
        mask = np.isin(self.head, heads.flatten().to_numpy())
        return _Minimisers(*(column[mask] for column in self))


def _take_doc_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in ("doc", "version")}


def _extract_heads(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        minimisers = _Minimisers.of(words.hashes(), words.offsets, shape)
        yield pa.record_batch(
            {"doc": batch["doc"].take(minimisers.text), "head": minimisers.head}
        )


def _extract_suffixes(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield suffixes for the listed heads, with context word hashes ordered from the head out."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        hashes = words.hashes()
        minimisers = _Minimisers.of(hashes, words.offsets, shape).among(batch["heads"])
        num_before = minimisers.word - minimisers.first_window
        num_after = shape.reach - num_before + minimisers.windows - 1
        left_indices = np.repeat(minimisers.word, num_before) - concat_ranges(
            1, num_before
        )
        right_indices = concat_ranges(minimisers.word + shape.head, num_after)
        yield pa.record_batch(
            {
                **_take_doc_keys(batch, minimisers.text),
                "position": (minimisers.word - words.offsets[minimisers.text]).astype(
                    np.int32
                ),
                "head": minimisers.head,
                "before": to_list_array(
                    hashes[left_indices].astype(np.int32), counts_to_offsets(num_before)
                ),
                "after": to_list_array(
                    hashes[right_indices].astype(np.int32), counts_to_offsets(num_after)
                ),
            }
        )


class _SortedSuffixes:
    """Suffixes sorted by head and one side's context, with longest common prefix (LCP) lengths."""

    def __init__(self, heads: np.ndarray, side: pa.Array, max_context_words: int):
        self.lengths = np.diff(get_list_offsets(side))
        keys = np.zeros((len(heads), max_context_words + 1), np.int32)
        keys[:, 0] = np.cumsum(mark_run_starts(heads))
        keys[get_parent_indices(self.lengths), concat_ranges(1, self.lengths)] = (
            side.flatten().to_numpy()
        )
        order = np.argsort(keys.view(f"V{keys.strides[0]}").ravel())
        keys = keys[order]
        lcp_lengths = np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(
            axis=1
        )
        self._shared_with_previous = np.concatenate([[0], lcp_lengths]) - 1
        self._rank = np.argsort(order)

    def intervals(self, num_words: int) -> np.ndarray:
        """Return each suffix's LCP interval id, grouping by head and ``num_words`` of context."""
        return np.cumsum(self._shared_with_previous < num_words)[self._rank]


def _match_neighbours(
    shape: _WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each suffix's duplicate windows, flagging those that occurred earlier.

    The suffix with the longest match to the right may not have the longest match to the left, so
    suffixes are sorted in both directions. A window is identified by one LCP interval from each.
    """
    for batch in _align_batches_by_head(batches):
        heads = batch["head"].to_numpy()
        position = batch["position"].to_numpy()
        occurrence_ids = np.cumsum(
            mark_run_starts(
                heads, batch["doc"].to_numpy(), batch["version"].to_numpy(), position
            )
        )
        left = _SortedSuffixes(heads, batch["before"], shape.reach)
        right = _SortedSuffixes(heads, batch["after"], shape.reach)
        repeated_mask, later_mask = np.zeros((2, shape.reach + 1, len(batch)), bool)
        for num_before in range(shape.reach + 1):
            num_after = shape.reach - num_before
            row_indices = np.flatnonzero(
                (left.lengths >= num_before) & (right.lengths >= num_after)
            )
            window_keys = (
                left.intervals(num_before) << 32 | right.intervals(num_after)
            )[row_indices]
            _, first_indices, window_ids = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            is_later = (
                occurrence_ids[row_indices]
                > occurrence_ids[row_indices[first_indices]][window_ids]
            )
            later_mask[num_before, row_indices] = is_later
            repeated_mask[num_before, row_indices] = (
                np.bincount(window_ids, is_later)[window_ids] > 0
            )

        for is_later, match_mask in (
            (True, later_mask),
            (False, repeated_mask & ~later_mask),
        ):
            row_indices = np.flatnonzero(match_mask.any(axis=0))
            min_before = match_mask[:, row_indices].argmax(axis=0)
            max_before = shape.reach - match_mask[::-1, row_indices].argmax(axis=0)
            yield pa.record_batch(
                {
                    **_take_doc_keys(batch, row_indices),
                    "start": (position[row_indices] - max_before).astype(np.int32),
                    "end": (position[row_indices] - min_before + shape.window).astype(
                        np.int32
                    ),
                    "is_later": np.full(len(row_indices), is_later),
                }
            )


def _align_batches_by_head(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that rows with the same head are never split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        heads = batch["head"].to_numpy()
        last_run_start = np.searchsorted(heads, heads[-1])
        if last_run_start:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def _match_windows(texts_df: DataFrame, shape: _WindowConfig) -> DataFrame:
    """Find matches for the listed heads by expanding each to its windows and comparing hashes."""

    def expand_to_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            hashes = words.hashes()
            minimisers = _Minimisers.of(hashes, words.offsets, shape).among(
                batch["heads"]
            )
            text_indices = np.repeat(minimisers.text, minimisers.windows)
            window_starts = concat_ranges(minimisers.first_window, minimisers.windows)
            yield pa.record_batch(
                {
                    **_take_doc_keys(batch, text_indices),
                    "start": (window_starts - words.offsets[text_indices]).astype(
                        np.int32
                    ),
                    "window": hash_ngrams(hashes, shape.window)[window_starts].view(
                        np.int64
                    ),
                }
            )

    windows_df = materialize(
        texts_df.mapInArrow(
            expand_to_windows, f"{_DOC_KEY_SCHEMA}, start int, window bigint"
        )
    )
    location = F.struct("doc", "version", "start")
    bounds_df = windows_df.groupBy("window").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    repeated_df = materialize(
        bounds_df.where("first != last").select("window", "first")
    )
    return salted_join(
        windows_df, repeated_df, "window", deal_by=["doc", "start"]
    ).select(
        "doc",
        "version",
        "start",
        (F.col("start") + shape.window).alias("end"),
        (location != F.col("first")).alias("is_later"),
    )


def _remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove later occurrences of repeated passages, including their trailing whitespace."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        matches = batch["matches"].flatten()
        base_offsets = np.repeat(
            words.offsets[:-1], np.diff(get_list_offsets(batch["matches"]))
        )
        starts, ends = (
            matches.field(name).to_numpy() + base_offsets for name in ("start", "end")
        )
        is_later = matches.field("is_later").to_numpy(zero_copy_only=False)
        repeated_mask = _span_coverage_mask(starts, ends, len(words.starts))
        removed_mask = _span_coverage_mask(
            starts[is_later], ends[is_later], len(words.starts)
        )

        text_indices, run_starts, run_ends = _find_marked_runs(
            removed_mask, words.offsets
        )
        next_word_starts = np.append(words.starts, len(words.data))[run_ends]
        byte_ranges = words.starts[run_starts], np.minimum(
            next_word_starts, words.text_offsets[text_indices + 1]
        )
        text_indices, run_starts, run_ends = _find_marked_runs(
            repeated_mask, words.offsets
        )
        bounds = [
            (word_indices - words.offsets[text_indices]).astype(np.int32)
            for word_indices in (run_starts, run_ends)
        ]
        passages = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "repeated_words": np.diff(
                    counts_to_offsets(repeated_mask)[words.offsets]
                ),
                "removed_words": np.diff(
                    counts_to_offsets(removed_mask)[words.offsets]
                ),
                "passages": to_list_array(
                    passages,
                    counts_to_offsets(np.bincount(text_indices, minlength=len(batch))),
                ),
                "text": _remove_byte_ranges(words, *byte_ranges),
            }
        )


def _span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _find_marked_runs(mask: np.ndarray, offsets: np.ndarray) -> Iterable[np.ndarray]:
    """Return the text index, start and exclusive end of each run of marked words within a text."""
    text_indices = get_parent_indices(np.diff(offsets))
    starts = np.flatnonzero(mark_run_starts(text_indices, mask))
    ends = starts + np.diff(starts, append=len(mask))
    return (column[mask[starts]] for column in (text_indices[starts], starts, ends))


def _remove_byte_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove byte ranges from the texts. Ranges must be sorted and not cross text boundaries."""
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    removed_bytes = counts_to_offsets(ends - starts)[
        np.searchsorted(ends, words.text_offsets, side="right")
    ]
    offsets = (words.text_offsets - removed_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
