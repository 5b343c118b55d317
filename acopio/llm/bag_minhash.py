"""BagMinHash (Ertl, 2018): signatures that estimate the weighted Jaccard similarity of multisets.

Weights are counts, so the weight levels are 1, 2, 3 and so on. Each level of each element has its
own rate-1 Poisson process, whose points are assigned to random signature slots. A bag includes the
levels up to each element's weight, and each slot stores the minimum point from those levels. Two
bags match in a slot when the minimum point of their union comes from a level that both include.

Processes are sampled top-down. A range of levels is merged into one higher-rate process, which is
split only while its first point could still lower a slot minimum. The initial ranges double in
width, so the common weight of 1 needs no splits and large weights need few.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from acopio.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    to_list_array,
    mark_run_starts,
    hash_ngrams,
    mix64,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
)

_SLOT_BITS = 24
_POINTS_PER_BATCH = 2**15
_MAX_DRAW_LENGTH = 64


class Bags(NamedTuple):
    """``count`` multisets as flat arrays of each distinct element's bag index, hash and weight."""

    count: int
    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> Bags:
        """Build a bag of word shingles per text. Short or empty texts are padded to one shingle."""
        words = Words.of(texts)
        lengths = np.diff(words.offsets)
        padding = np.maximum(shingle_size - lengths, 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        counts = lengths + padding - shingle_size + 1
        shingles = hash_ngrams(padded, shingle_size)[
            concat_ranges(counts_to_offsets(lengths + padding)[:-1], counts)
        ]
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        bag_idx = get_parent_indices(counts)
        run_starts = np.flatnonzero(mark_run_starts(bag_idx, shingles))
        return cls(
            len(texts),
            bag_idx[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(bag_idx)),
        )

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.bag, self.weight, self.count).astype(np.int64)

    def as_sets(self) -> pa.ListArray:
        """Expand each element to one hash per level, so set overlap equals multiset overlap."""
        level_hashes = np.repeat(self.element, self.weight) + concat_ranges(
            0, self.weight
        ).astype(np.uint64)
        return to_list_array(
            level_hashes.view(np.int64), counts_to_offsets(self.sizes())
        )


class _PoissonProcesses(NamedTuple):
    """Poisson processes spanning ``width`` levels, the lowest ``owned`` of which are in the bag."""

    bag: np.ndarray
    seed: np.ndarray
    first_point: np.ndarray
    width: np.ndarray
    owned: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        return _PoissonProcesses(*(column[mask] for column in self))


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Return one row of ``signature_size`` 64-bit values per bag. Bags must be non-empty."""
    slot_minima = np.full((bags.count, signature_size), np.inf)
    _update_slot_minima(
        slot_minima, bags.bag, bags.element, _sample_exponential(mix64(bags.element))
    )
    processes = _init_doubling_ranges(bags)
    while len(processes.bag):
        processes = processes.where(
            processes.first_point < slot_minima.max(axis=1)[processes.bag]
        )
        single_level = processes.where(processes.width == 1)
        _update_slot_minima(
            slot_minima, single_level.bag, single_level.seed, single_level.first_point
        )
        processes = _split_processes(processes.where(processes.width > 1))
    return slot_minima.view(np.uint64)


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its position."""
    slot_hashes = mix64(
        signatures + GOLDEN_GAMMA * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        slot_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample exponential waiting times with mean 1 from the bits not used for slot selection."""
    return -np.log(((random_bits >> _SLOT_BITS) + 0.5) / 2 ** (64 - _SLOT_BITS))


def _init_doubling_ranges(bags: Bags) -> _PoissonProcesses:
    """Create processes for the level ranges 2, 3-4, 5-8 and so on, up to each element's weight."""
    repeated_idx = np.flatnonzero(bags.weight > 1)
    _, range_counts = np.frexp(bags.weight[repeated_idx] - 1)
    element_idx = repeated_idx[get_parent_indices(range_counts)]
    width = 1 << concat_ranges(0, range_counts)
    seed = mix64(bags.element[element_idx] ^ width.astype(np.uint64))
    owned = np.minimum(bags.weight[element_idx] - width, width)
    return _PoissonProcesses(
        bags.bag[element_idx],
        seed,
        _sample_exponential(mix64(seed)) / width,
        width,
        owned,
    )


def _split_processes(parents: _PoissonProcesses) -> _PoissonProcesses:
    """Split each process in half, assigning its first point to a randomly chosen child.

    The process is memoryless, so the other child samples a new waiting time from that point.
    """
    bag_idx, parent_seed, first_point, width, owned = (
        np.repeat(column, 2) for column in parents
    )
    child_idx = np.arange(len(bag_idx)) % 2
    width = width // 2
    seed = mix64(parent_seed ^ (child_idx + 1).astype(np.uint64))
    needs_new_point = (mix64(~parent_seed) & 1) != child_idx
    first_point = (
        first_point + needs_new_point * _sample_exponential(mix64(seed)) / width
    )
    owned = np.minimum(owned - child_idx * width, width)
    return _PoissonProcesses(bag_idx, seed, first_point, width, owned).where(owned > 0)


def _update_slot_minima(
    slot_minima: np.ndarray, bag_idx: np.ndarray, seed: np.ndarray, point: np.ndarray
) -> None:
    """Update ``slot_minima`` in place with points from single-level processes.

    Each process starts at ``point`` and stops once it can no longer lower any slot minimum.
    """
    signature_size = slot_minima.shape[1]
    while len(bag_idx):
        num_draws = min(_MAX_DRAW_LENGTH, max(1, _POINTS_PER_BATCH // len(bag_idx)))
        seeds = (
            seed + GOLDEN_GAMMA * np.arange(1, num_draws + 1, dtype=np.uint64)[:, None]
        )
        random_bits = mix64(seeds)
        points = np.vstack([point, _sample_exponential(random_bits)])
        for step in range(num_draws):
            points[step + 1] += points[step]
        slots = (
            (random_bits & (2**_SLOT_BITS - 1)) * signature_size >> _SLOT_BITS
        ).view(np.int64)
        np.minimum.at(
            slot_minima.ravel(),
            (bag_idx * signature_size + slots).ravel(),
            points[:-1].ravel(),
        )
        active_idx = np.flatnonzero(points[-1] < slot_minima.max(axis=1)[bag_idx])
        bag_idx = bag_idx[active_idx]
        seed = seeds[-1, active_idx]
        point = points[-1, active_idx]
