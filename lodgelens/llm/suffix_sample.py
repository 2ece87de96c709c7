"""A sparse suffix array that finds every duplicate window of a given length.

Each window is anchored at its minimizer, the key-length substring with the lowest hash. Equal
windows have their anchors at the same offset, and adjacent windows usually share an anchor, so only
suffixes starting at anchors (about 1 in 35) need sorting. Each is stored with its preceding bytes,
and two windows are equal if the bytes around their anchors match far enough in both directions
(Loukides and Pissis, 2021). Hashes only sample and partition suffixes; equality is checked on bytes.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lodgelens.llm.arrays import concat_rows, splitmix64, take_rows
from lodgelens.llm.suffix_runs import sort_strings

_WORD_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows hashed per chunk, sized to keep the arrays in the CPU cache.
_CHUNK = 2**15


class Anchors(NamedTuple):
    """Each anchor's ``position``, the starts of its ``first`` and ``last`` windows, and its key."""

    position: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray


class Spans(NamedTuple):
    """Byte ranges ``[start, end)`` in the texts identified by ``place`` and ``text_hash``."""

    place: np.ndarray
    text_hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


class SuffixSample:
    """Samples suffixes for ``length``-byte windows and finds duplicates from their sort order."""

    def __init__(self, length: int):
        if not 24 <= length <= 10_000:
            raise ValueError("a repeat must be from 24 to 10,000 bytes long")
        self.length = length
        self.key_bytes = 32 if length >= 64 else 16
        self._reach = length - self.key_bytes
        # Compared bytewise, records sort by content and then by location.
        self._record = np.dtype(
            [
                ("after", np.uint8, length),
                ("before", np.uint8, self._reach),
                ("nearest", ">u2"),
                ("farthest", ">u2"),
                ("place", ">u8"),
                ("text_hash", ">u8"),
                ("position", ">u4"),
            ]
        )
        self.width = self._record.itemsize
        self._content_width = self._record.fields["place"][1]

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Anchors:
        """Return the anchors of all windows that lie within one of the concatenated texts."""
        padded = np.pad(data, (0, self.length))
        ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[ends] = True
        chunks, prev_anchor = [], -1
        for start in range(0, len(is_boundary), _CHUNK):
            keys, minimizers = self._lowest_keys(
                padded[start : start + _CHUNK + self.length - 1]
            )
            is_new_anchor = np.diff(minimizers, prepend=prev_anchor - start) != 0
            first = np.flatnonzero(is_new_anchor | is_boundary[start : start + _CHUNK])
            chunks.append(
                Anchors(
                    start + minimizers[first],
                    start + first,
                    first,
                    keys[minimizers[first]],
                )
            )
            prev_anchor = start + minimizers[-1]
        runs = concat_rows(*chunks)
        runs = take_rows(runs, slice(-1))._replace(last=runs.first[1:] - 1)
        runs = take_rows(
            runs, runs.first < ends[np.searchsorted(offsets, runs.first, "right") - 1]
        )
        return runs._replace(key=splitmix64(runs.key).view(np.int64))

    def records(
        self, data: np.ndarray, anchors: Anchors, text_spans: Spans
    ) -> np.ndarray:
        """Build sortable byte records. ``text_spans`` locates each anchor's text in ``data``."""
        min_offset = anchors.position - anchors.last
        max_offset = anchors.position - anchors.first
        start = anchors.first.min()
        padded = np.pad(
            data[start : anchors.last.max() + self.length], (self._reach, self.length)
        )
        context = sliding_window_view(padded, self._reach + self.length)[
            anchors.position - start
        ]
        after = context[:, self._reach :]
        before = context[:, self._reach - 1 :: -1]

        records = np.empty(len(min_offset), self._record)
        records["after"] = after * (
            np.arange(self.length) < self.length - min_offset[:, None]
        )
        records["before"] = before * (np.arange(self._reach) < max_offset[:, None])
        records["nearest"], records["farthest"] = min_offset, max_offset
        records["place"] = text_spans.place.view(np.uint64) ^ 2**63
        records["text_hash"] = text_spans.text_hash.view(np.uint64)
        records["position"] = anchors.position - text_spans.start
        return records.view(np.uint8).reshape(-1, self.width)

    def split_copies(
        self, strings: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, Spans]:
        """Return a mask of the first sorted record per content, and the spans of its duplicates.

        A record that also matches on location comes from a duplicate input row and gets no span.
        """
        is_first = lcps < self._content_width
        duplicates = strings[~is_first & (lcps < self.width)].view(self._record).ravel()
        return is_first, self._spans(
            duplicates, duplicates["farthest"], duplicates["nearest"]
        )

    def repeats(self, strings: np.ndarray, lcps: np.ndarray) -> Spans:
        """Given sorted records, return spans covering exactly the windows that also occur earlier."""
        is_first, duplicate_spans = self.split_copies(strings, lcps)
        strings, lcps = strings[is_first], lcps[is_first]
        has_shared_key = np.maximum(lcps, np.append(lcps[1:], 0)) >= self.key_bytes
        strings = strings[has_shared_key]
        lcps = lcps[has_shared_key]

        location_order = sort_strings(strings[:, self._content_width :])[0]
        records = strings[location_order].view(self._record).ravel()
        backward_order, backward_lcps = sort_strings(records["before"])
        backward_rank = np.argsort(backward_order)
        min_offset = records["nearest"].astype(int)
        max_offset = records["farthest"].astype(int)

        # Column 1 + offset flags the window that starts offset bytes before the anchor.
        is_duplicate = np.zeros((len(records), self._reach + 3), bool)
        for offset in range(self._reach + 1):
            candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
            forward_group = np.cumsum(lcps < self.length - offset)[
                location_order[candidates]
            ]
            backward_group = np.cumsum(backward_lcps < offset)[
                backward_rank[candidates]
            ]
            earliest = np.unique(
                forward_group << 32 | backward_group, return_index=True
            )[1]
            is_duplicate[np.delete(candidates, earliest), 1 + offset] = True
        record_idx, bounds = np.nonzero(np.diff(is_duplicate, axis=1))
        return concat_rows(
            duplicate_spans,
            self._spans(records[record_idx[::2]], bounds[1::2] - 1, bounds[::2]),
        )

    def _spans(
        self, records: np.ndarray, max_offset: np.ndarray, min_offset: np.ndarray
    ) -> Spans:
        position = records["position"].astype(np.int64)
        return Spans(
            (records["place"] ^ 2**63).view(np.int64),
            records["text_hash"].astype(np.int64),
            position - max_offset,
            position - min_offset + self.length,
        )

    def _lowest_keys(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the key hash at each position and the minimizer position of each window."""
        keys = (
            np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)
            * _MULTIPLIER
        )
        width = _WORD_BYTES
        while width < self.key_bytes:
            keys ^= keys >> 29
            keys = (keys[:-width] * _MULTIPLIER + keys[width:]) * _MULTIPLIER
            width *= 2

        # Pack the position into the low bits so that ties resolve to the leftmost key.
        window_min = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64)
        width = 1
        while width <= self._reach:
            step = min(width, self._reach + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width += step
        return keys, (window_min & 0xFFFFFFFF).view(np.int64)
