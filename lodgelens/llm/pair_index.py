"""Vectorized byte-pair encoding (BPE) merges over many words, using an index of pair positions."""

import heapq

import numpy as np

from lodgelens.llm.arrays import lengths_to_offsets, change_mask

_NONE = -1


class MergeTable:
    """The BPE merge rules of a vocabulary. Row ``rank`` holds the left, right and merged IDs."""

    def __init__(self, merges: np.ndarray):
        self.merges = merges
        pairs = _pack_pair(merges[:, 0], merges[:, 1])
        self._ranks = np.append(np.argsort(pairs), _NONE)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of IDs, or -1 if it has no merge rule."""
        pairs = _pack_pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


class PairIndex:
    """Stores words as linked lists of symbols and indexes the positions of mergeable pairs.

    Applying merges in ascending rank order is equivalent to encoding each word separately, because
    a merge only creates pairs of later ranks. All occurrences of a rank are merged in one step.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, table: MergeTable):
        self._symbols = symbols.astype(np.int32)
        self._bounds = offsets
        self._table = table
        self._next = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self._previous = np.arange(-1, len(symbols), dtype=np.int32)
        self._next[offsets - 1] = self._previous[offsets] = _NONE
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._add_pairs(np.arange(len(symbols), dtype=np.int32))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token IDs and the word offsets."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        keep_mask = self._symbols != _NONE
        return self._symbols[keep_mask], lengths_to_offsets(keep_mask)[self._bounds]

    def _add_pairs(self, positions: np.ndarray) -> None:
        positions = positions[self._next[positions] != _NONE]
        ranks = self._table.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(change_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank == _NONE:
                continue
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active, rank)
            self._occurrences[rank].append(positions[start:end])

    def _merge(self, rank: int) -> None:
        left, right, merged = self._table.merges[rank]
        # Earlier merges may have invalidated indexed pairs; stale entries are removed lazily here.
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[self._symbols[positions] == left]
        positions = positions[self._symbols[self._next[positions]] == right]
        if not len(positions):
            return
        if left == right:
            positions = self._every_other(np.sort(positions))

        right_positions = self._next[positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _NONE
        self._next[positions] = self._next[right_positions]
        self._previous[self._next[positions]] = positions
        previous = self._previous[positions]
        previous = previous[(previous != _NONE) & (self._symbols[previous] != merged)]
        self._add_pairs(np.concatenate([previous, positions]))

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, in each run of a repeated symbol."""
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        run_start = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_start) % 2 == 0]


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
