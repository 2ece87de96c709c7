"""Front coding and LCP-aware loser tree merging for sorted runs of fixed-width strings.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Strings are rows
of a byte matrix. A string's ``lcp`` is the length of its longest common prefix (LCP) with the
previous string.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_LCP_TYPE = "<u2"
# Sentinel LCP for an exhausted run. It is below any valid LCP, so the run loses every comparison.
_EXHAUSTED = -1


class Run(NamedTuple):
    """A front-coded sorted run: each string omits the prefix it shares with the previous one."""

    lcps: bytes
    tails: bytes


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the strings, and the LCP array in sorted order."""
    order = np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )
    return order, _common_prefix_lengths(strings[order])


def front_coded(strings: np.ndarray) -> Run:
    """Encode sorted strings as a front-coded run."""
    lcps = _common_prefix_lengths(strings).astype(_LCP_TYPE)
    is_tail = np.arange(strings.shape[1], dtype=_LCP_TYPE) >= lcps[:, None]
    return Run(lcps.tobytes(), strings[is_tail].tobytes())


def merge_runs(runs: Sequence[Run], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs and return the sorted strings with their LCP array."""
    merged, lcps = bytearray(), []
    for string, lcp in LoserTree([_decode_run(run, width) for run in runs]):
        merged += string
        lcps.append(lcp)
    return np.frombuffer(merged, np.uint8).reshape(-1, width), np.array(lcps)


class LoserTree:
    """K-way merge of sorted ``(string, lcp)`` sources that skips prefixes known to be equal.

    Each node stores the loser of its comparison and the loser's LCP with the winner. All losers on
    the path of the last emitted string have LCPs relative to that string, as does the next string
    from its source. Of two such strings, the one with the longer LCP sorts first. Bytes are only
    compared when the LCPs tie, starting at that offset.
    """

    def __init__(self, sources: Sequence[Iterator[tuple[bytes, int]]]):
        self._sources = sources
        first_items = [next(source, (b"", _EXHAUSTED)) for source in sources]
        self._heads = [string for string, _ in first_items]
        self._losers = [(0, _EXHAUSTED)] * len(sources)
        winners = [
            *self._losers,
            *((source, lcp) for source, (_, lcp) in enumerate(first_items)),
        ]
        for node in range(len(sources) - 1, 0, -1):
            winners[node], self._losers[node] = self._play(
                *winners[2 * node : 2 * node + 2]
            )
        self._winner = winners[1] if sources else (0, _EXHAUSTED)

    def __iter__(self) -> Iterator[tuple[bytes, int]]:
        heads, losers, (source, lcp) = self._heads, self._losers, self._winner
        while lcp != _EXHAUSTED:
            yield heads[source], lcp
            heads[source], lcp = next(self._sources[source], (b"", _EXHAUSTED))
            node = (len(heads) + source) >> 1
            while node:
                if losers[node][1] >= lcp:
                    (source, lcp), losers[node] = self._play(
                        (source, lcp), losers[node]
                    )
                node >>= 1

    def _play(
        self, a: tuple[int, int], b: tuple[int, int]
    ) -> tuple[tuple[int, int], ...]:
        """Compare two ``(source, lcp)`` entries and return ``(winner, loser)``.

        Both LCPs must be relative to the same string.
        """
        known_lcp = a[1]
        if known_lcp != b[1] or known_lcp == _EXHAUSTED:
            return (a, b) if known_lcp > b[1] else (b, a)
        a_tail = int.from_bytes(self._heads[a[0]][known_lcp:], "big")
        b_tail = int.from_bytes(self._heads[b[0]][known_lcp:], "big")
        pair_lcp = len(self._heads[a[0]]) - ((a_tail ^ b_tail).bit_length() + 7) // 8
        return (a, (b[0], pair_lcp)) if a_tail <= b_tail else (b, (a[0], pair_lcp))


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    count, width = strings.shape
    is_mismatch = np.ones((count, width + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=is_mismatch[1:, :width])
    return is_mismatch.argmax(axis=1)


def _decode_run(run: Run, width: int) -> Iterator[tuple[bytes, int]]:
    string, start = b"", 0
    for lcp in np.frombuffer(run.lcps, _LCP_TYPE).tolist():
        end = start + width - lcp
        string = string[:lcp] + run.tails[start:end]
        start = end
        yield string, lcp
