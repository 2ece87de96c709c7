"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Each element has one rate-1 Poisson process per weight level 1, 2, ..., and an element of weight w
uses the first w. Every point is assigned to a random signature slot, and each slot stores its
minimum arrival time. The probability that two bags match in a slot is then exactly their weighted
Jaccard similarity, sum(min) / sum(max).

Hierarchical sampling keeps this fast for large weights: a range of levels is first sampled as one
process with their combined rate, and is bisected only while its next point could still lower a
slot's minimum.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from lodgelens.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    concat_rows,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
    split_words,
    take_rows,
)

# SplitMix64 increment: the n-th value of a stream is splitmix64(seed + n * _SEED_INCREMENT).
_SEED_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
# When few processes remain, each draws several points per iteration, about this many in total.
_POINTS_PER_BATCH = 2**15


class Bags(NamedTuple):
    """The distinct elements and weights of a batch of bags, sorted by bag index (``owner``)."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return bag indices and one token per unit of weight, so set and bag overlap are equal."""
        occurrence_idx = concat_ranges(np.zeros_like(self.weight), self.weight).astype(
            np.uint64
        )
        return (
            self.owner.repeat(self.weight),
            self.element.repeat(self.weight) + occurrence_idx * _SEED_INCREMENT,
        )


class _RangeProcesses(NamedTuple):
    """Poisson processes covering levels ``low + 1`` to ``high``, each with its first point."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    slot: np.ndarray


class _LevelProcesses(NamedTuple):
    """Single-level Poisson processes, each with its latest arrival time."""

    owner: np.ndarray
    stream: np.ndarray
    time: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Build a bag of hashed word shingles for each text, weighted by frequency.

    A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
    """
    words = split_words(texts)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that shingles do not cross document boundaries.
    lengths = np.diff(words.bounds)
    starts = lengths_to_offsets(lengths + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= _SEED_INCREMENT
        rolling_hashes += padded[offset : offset + starts[-1]]
    shingle_counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingles = splitmix64(rolling_hashes[concat_ranges(starts[:-1], shingle_counts)])

    bag_offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(bag_offsets, bag_offsets[1:]):
        shingles[start:end].sort()
    bag_ids = offsets_to_segment_ids(bag_offsets)
    run_starts = np.flatnonzero(change_mask(bag_ids, shingles))
    return Bags(
        bag_ids[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def compute_signatures(bags: Bags, num_bags: int, num_slots: int) -> np.ndarray:
    """Return one row of minimum arrival times per bag. An empty bag's row is all infinity."""
    signatures = np.full((num_bags, num_slots), np.inf)
    levels = _LevelProcesses(bags.owner, bags.element, np.zeros(len(bags.owner)))
    ranges = _init_upper_ranges(bags, num_slots)
    while len(levels.owner) or len(ranges.owner):
        levels = _advance_processes(levels, signatures)
        if len(ranges.owner):
            covered = take_rows(ranges, ranges.high <= ranges.weight)
            np.minimum.at(
                signatures.ravel(),
                covered.owner * num_slots + covered.slot,
                covered.time,
            )
            leaves = take_rows(covered, covered.high - covered.low == 1)
            seeds = _derive_seed(leaves.element, leaves.high, leaves.high)
            levels = concat_rows(
                levels, _LevelProcesses(leaves.owner, seeds, leaves.time)
            )
            ranges = _split_ranges(
                take_rows(ranges, ranges.high - ranges.low > 1), num_slots
            )
        max_times = signatures.max(axis=1)
        levels = take_rows(
            levels, np.flatnonzero(levels.time < max_times[levels.owner])
        )
        ranges = take_rows(
            ranges,
            (ranges.low < ranges.weight) & (ranges.time < max_times[ranges.owner]),
        )
    return signatures


def _init_upper_ranges(bags: Bags, num_slots: int) -> _RangeProcesses:
    """Create processes for the level ranges 2, 3 to 4, 5 to 8, ... up to each element's weight."""
    repeated = take_rows(bags, bags.weight > 1)
    range_counts = np.frexp(repeated.weight - 1)[1]
    bag_ids, element, weight = (column.repeat(range_counts) for column in repeated)
    low = 1 << concat_ranges(np.zeros_like(range_counts), range_counts)
    wait_time, slot = _draw_point(_derive_seed(element, low, 2 * low), num_slots)
    return _RangeProcesses(
        bag_ids, element, weight, low, 2 * low, wait_time / low, slot
    )


def _split_ranges(parent: _RangeProcesses, num_slots: int) -> _RangeProcesses:
    """Bisect each range and assign its point to a random half.

    The process is memoryless, so the other half restarts from that point's arrival time.
    """
    middle = (parent.low + parent.high) // 2
    in_lower_half = (
        splitmix64(
            _derive_seed(parent.element, parent.low, parent.high) + _SEED_INCREMENT
        )
        & 1
        == 1
    )
    halves = []
    for low, high, inherits_point in (
        (parent.low, middle, in_lower_half),
        (middle, parent.high, ~in_lower_half),
    ):
        wait_time, slot = _draw_point(
            _derive_seed(parent.element, low, high), num_slots
        )
        time = np.where(
            inherits_point, parent.time, parent.time + wait_time / (high - low)
        )
        slot = np.where(inherits_point, parent.slot, slot)
        halves.append(parent._replace(low=low, high=high, time=time, slot=slot))
    return concat_rows(*halves)


def _advance_processes(
    levels: _LevelProcesses, signatures: np.ndarray
) -> _LevelProcesses:
    """Draw the next points of each process and update the minima in ``signatures`` in place."""
    num_slots = signatures.shape[1]
    num_points = int(
        np.clip(_POINTS_PER_BATCH // max(1, len(levels.owner)), 1, num_slots)
    )
    rng_states = (
        levels.stream
        + np.arange(1, num_points + 1, dtype=np.uint64)[:, None] * _SEED_INCREMENT
    )
    times, slot = _draw_point(rng_states, num_slots)
    times[0] += levels.time
    if num_points > 1:
        times = times.cumsum(axis=0)
    np.minimum.at(
        signatures.ravel(), (levels.owner * num_slots + slot).ravel(), times.ravel()
    )
    return _LevelProcesses(levels.owner, rng_states[-1], times[-1])


def _derive_seed(element: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Derive a seed from the element and level range, independent of the bag and weight."""
    return splitmix64(element ^ splitmix64((low << 32 | high).astype(np.uint64)))


def _draw_point(rng_state: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw a rate-1 exponential waiting time and a signature slot."""
    bits = splitmix64(rng_state)
    wait_time = -np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
    return wait_time, ((bits & 0xFFFFFFFF) * num_slots >> 32).view(np.int64)
