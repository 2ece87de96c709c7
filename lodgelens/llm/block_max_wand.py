"""Per-shard inverted index and exact top-k search with block-max WAND (Ding and Suel, 2011).

Documents are sorted by most frequent term and then by descending length, so each block contains
similar documents and has tight score bounds. Queries scan the blocks in order, using the k-th best
score so far as a threshold. A document becomes a pivot, and is fully scored, only if its score's
upper bound reaches that threshold.

As in WAND, the cursors of a query's rare terms advance first. Here they consume an entire posting
list at once, which makes their contribution to the bound exact. Long posting lists, which account
for most of a query's postings, are deferred and contribute their block maxima instead. Their blocks
are read only for queries with a pivot in that block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgelens.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    to_flat_bytes,
    concat_rows,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
    take_rows,
)

# Postings are sorted by term; ``holders`` is each term's document frequency (posting list length).
# Large columns are packed so that Spark can pass them to a task without per-value conversion.
INDEX_SCHEMA = """doc_ids array<long>, lengths array<long>, terms string, holders binary, postings binary,
    frequencies binary"""

BLOCK_DOCS = 128

# A posting list is long if it covers more than 1 / _LONG_POSTINGS_THRESHOLD of the documents.
# Long lists are stored in a dense array of at most _LONG_CELLS cells.
_LONG_POSTINGS_THRESHOLD = 24
_LONG_CELLS = 2**22
# Defer a long list if it touches more than 1 / _DEFER_THRESHOLD of the query-document pairs.
_DEFER_THRESHOLD = 300
_PAIRS_PER_BATCH = 2**20
_QUERIES_PER_FETCH = 8
# Term scores are quantised to this unit, so sums are exact and ties do not depend on order.
_SCORE_UNIT = 2.0**-30
# Short-list postings are packed integers: document index in this many low bits, score above.
_DOC_BITS = 22


class Hits(NamedTuple):
    """Scored query-document matches. ``query`` is the query's index within its block."""

    query: np.ndarray
    doc_id: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class Bm25:
    """Okapi BM25 parameters. Repeated query terms are counted once."""

    k1: float = 1.2
    b: float = 0.75

    def saturation(
        self, term_freq: np.ndarray, relative_length: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_length)
        return term_freq * (self.k1 + 1) / (term_freq + length_norm)


def build_inverted_index(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Index a batch of ``doc_id`` and ``text`` rows, returning one ``INDEX_SCHEMA`` row."""
    words = split_words(docs["text"])
    lengths = np.diff(words.bounds)
    term_doc_pairs = words.codes.astype(np.int64) << 32
    term_doc_pairs |= offsets_to_segment_ids(words.bounds)
    term_doc_pairs, term_freqs = np.unique(term_doc_pairs, return_counts=True)
    term_ids = term_doc_pairs >> 32
    doc_idx = term_doc_pairs & 0xFFFFFFFF

    top_terms = np.zeros(len(lengths), np.int64)
    np.maximum.at(top_terms, doc_idx, term_freqs << 32 | term_ids)
    _, group_ids, group_sizes = np.unique(
        top_terms & 0xFFFFFFFF, return_inverse=True, return_counts=True
    )
    doc_order = np.lexsort(
        (
            -lengths,
            np.where(group_sizes[group_ids] >= BLOCK_DOCS, group_ids, len(group_sizes)),
        )
    )

    postings = np.argsort(doc_order)[doc_idx]
    columns_to_pack = {
        "holders": np.bincount(term_ids),
        "postings": postings,
        "frequencies": term_freqs,
    }
    terms = pa.ListArray.from_arrays(
        [0, len(words.vocabulary)], words.vocabulary.cast(pa.string())
    )
    return pa.record_batch(
        {
            "doc_ids": [docs["doc_id"].to_numpy()[doc_order]],
            "lengths": [lengths[doc_order]],
            "terms": pc.binary_join(terms, " "),
            **{name: [_pack_uints(values)] for name, values in columns_to_pack.items()},
        }
    )


def vocabulary(index: pa.StructScalar) -> pa.RecordBatch:
    """Return each ``term`` of an ``INDEX_SCHEMA`` row with its document frequency (``holders``)."""
    doc_freqs = _unpack_uints(index["holders"]).astype(np.int64)
    terms = pc.split_pattern(index["terms"], " ").values[: len(doc_freqs)]
    return pa.record_batch({"term": terms, "holders": doc_freqs})


class ShardSearch:
    """Searches one shard for a block of queries. Both are ``INDEX_SCHEMA`` rows."""

    def __init__(
        self,
        shard: pa.StructScalar,
        queries: pa.StructScalar,
        idf: np.ndarray,
        mean_length: float,
        bm25: Bm25,
    ):
        """Precompute term scores. ``idf`` (per query term) and ``mean_length`` are corpus-wide."""
        self._doc_ids = _unpack_uints(shard["doc_ids"])
        self._blocks = -(-len(self._doc_ids) // BLOCK_DOCS)
        self.blocks_read = 0

        shard_vocab = vocabulary(shard)
        query_vocab = vocabulary(queries)
        term_ids = (
            pc.index_in(query_vocab["term"], shard_vocab["term"])
            .fill_null(-1)
            .to_numpy()
        )
        matched_terms = np.flatnonzero(term_ids >= 0)
        doc_freqs = shard_vocab["holders"].to_numpy()
        list_sizes = doc_freqs[term_ids[matched_terms]]
        posting_idx = concat_ranges(
            lengths_to_offsets(doc_freqs)[term_ids[matched_terms]], list_sizes
        )

        # From here on, terms are indexed by their position in matched_terms.
        doc_idx = _unpack_uints(shard["postings"])[posting_idx].astype(np.int64)
        relative_length = (_unpack_uints(shard["lengths"]) / mean_length)[doc_idx]
        scores = bm25.saturation(
            _unpack_uints(shard["frequencies"])[posting_idx], relative_length
        )
        scores *= (idf[matched_terms] / _SCORE_UNIT).repeat(list_sizes)
        scores = np.ceil(scores, out=scores).astype(np.int64)
        self._lists = _to_binary_lists(
            scores << _DOC_BITS | doc_idx, lengths_to_offsets(list_sizes)
        )
        self._asks = _terms_by_query(queries, matched_terms)

        long_lists = np.flatnonzero(
            list_sizes * _LONG_POSTINGS_THRESHOLD > len(self._doc_ids)
        )
        long_lists = long_lists[
            np.argsort(-list_sizes[long_lists])[
                : _LONG_CELLS // (self._blocks * BLOCK_DOCS)
            ]
        ]
        posting_idx = concat_ranges(
            lengths_to_offsets(list_sizes)[long_lists], list_sizes[long_lists]
        )
        dense_rows = offsets_to_segment_ids(lengths_to_offsets(list_sizes[long_lists]))
        self._long = np.zeros((self._blocks, len(long_lists), BLOCK_DOCS))
        self._long[
            doc_idx[posting_idx] // BLOCK_DOCS,
            dense_rows,
            doc_idx[posting_idx] % BLOCK_DOCS,
        ] = scores[posting_idx]
        self._block_max = self._long.max(axis=2).T
        self._long_share = np.append(list_sizes[long_lists] / len(self._doc_ids), 0)
        self._long_row = np.full(len(list_sizes), len(long_lists))
        self._long_row[long_lists] = np.arange(len(long_lists))

    def top(self, k: int, min_scores: np.ndarray) -> Hits:
        """Return each query's top k hits that reach its minimum score.

        ``min_scores`` holds each query's k-th best score from other shards.
        """
        # Queries are sorted like documents, so those in a batch share most of their long lists.
        num_batches = -(
            -len(min_scores) * self._blocks * BLOCK_DOCS // _PAIRS_PER_BATCH
        )
        batches = np.array_split(
            np.arange(len(min_scores)), min(num_batches, len(min_scores))
        )
        return concat_rows(
            *(
                _top_k_hits(
                    concat_rows(*self._traverse(batch, k, min_scores[batch])), k
                )
                for batch in batches
            )
        )

    def _traverse(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> Iterator[Hits]:
        query_terms = self._asks.take(queries)
        query_idx = query_terms.value_parent_indices().to_numpy()
        term_ids = query_terms.values.to_numpy()
        row_idx = self._long_row[term_ids]
        query_fraction = np.bincount(row_idx, minlength=len(self._long_share)) / len(
            queries
        )
        should_defer = query_fraction * self._long_share * _DEFER_THRESHOLD > 1
        deferred_lists = np.flatnonzero(should_defer)
        is_deferred = should_defer[row_idx]

        query_term_matrix = np.zeros((len(queries), len(deferred_lists)))
        query_term_matrix[
            query_idx[is_deferred], (should_defer.cumsum() - 1)[row_idx[is_deferred]]
        ] = 1
        partial_scores = self._summed(
            query_idx[~is_deferred], term_ids[~is_deferred], len(queries)
        )
        upper_bounds = (
            partial_scores.max(axis=2)
            + query_term_matrix @ self._block_max[deferred_lists]
        )

        top_scores = np.maximum(min_scores / _SCORE_UNIT, 1)[:, None].repeat(k, axis=1)
        threshold = top_scores[:, 0]
        yield Hits(queries[:0], self._doc_ids[:0], min_scores[:0])
        for block in range(self._blocks):
            active_rows = np.flatnonzero(upper_bounds[:, block] >= threshold)
            if not len(active_rows):
                continue
            self.blocks_read += len(active_rows)
            scores = partial_scores[active_rows, block] + query_term_matrix[
                active_rows
            ] @ self._long[block].take(deferred_lists, axis=0)
            meets_threshold = scores.max(axis=1) >= threshold[active_rows]
            active_rows = active_rows[meets_threshold]
            scores = scores[meets_threshold]
            top_scores[active_rows] = np.partition(
                np.hstack([top_scores[active_rows], scores]), -k, axis=1
            )[:, -k:]
            row_idx, doc_idx = np.nonzero(scores >= threshold[active_rows, None])
            doc_ids = self._doc_ids[block * BLOCK_DOCS + doc_idx]
            yield Hits(
                queries[active_rows[row_idx]],
                doc_ids,
                scores[row_idx, doc_idx] * _SCORE_UNIT,
            )

    def _summed(
        self, query_idx: np.ndarray, term_ids: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Sum scores over the terms' full posting lists, by query, block and document."""
        query_offsets = np.searchsorted(query_idx, np.arange(num_queries + 1))
        partial_scores = np.empty((num_queries, self._blocks * BLOCK_DOCS))
        for batch_start in range(0, num_queries, _QUERIES_PER_FETCH):
            batch_offsets = query_offsets[
                batch_start : batch_start + _QUERIES_PER_FETCH + 1
            ]
            data, byte_offsets = to_flat_bytes(
                self._lists.take(term_ids[batch_offsets[0] : batch_offsets[-1]])
            )
            for row, (start, end) in enumerate(
                pairwise(byte_offsets[batch_offsets - batch_offsets[0]]), batch_start
            ):
                postings = data[start:end].view(np.int64)
                doc_idx = postings & (2**_DOC_BITS - 1)
                partial_scores[row] = np.bincount(
                    doc_idx, postings >> _DOC_BITS, partial_scores.shape[1]
                )
        return partial_scores.reshape(num_queries, self._blocks, BLOCK_DOCS)


def _terms_by_query(queries: pa.StructScalar, term_ids: np.ndarray) -> pa.ListArray:
    """Return each query's terms as positions in ``term_ids``."""
    query_freqs = _unpack_uints(queries["holders"])
    num_queries = len(queries["doc_ids"])
    query_idx = _unpack_uints(queries["postings"])[
        concat_ranges(lengths_to_offsets(query_freqs)[term_ids], query_freqs[term_ids])
    ]
    offsets = lengths_to_offsets(np.bincount(query_idx, minlength=num_queries))
    positions = offsets_to_segment_ids(lengths_to_offsets(query_freqs[term_ids]))
    return pa.ListArray.from_arrays(
        offsets, positions[np.argsort(query_idx, kind="stable")]
    )


def _pack_uints(values: np.ndarray) -> bytes:
    """Pack values as the narrowest unsigned type that fits, with its width in a trailing byte."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack_uints(field: pa.Scalar) -> np.ndarray:
    if isinstance(field, pa.ListScalar):
        return field.values.to_numpy()
    data = field.as_buffer()
    return np.frombuffer(data[:-1], f"<u{data[len(data) - 1]}")


def _to_binary_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap numeric lists as binary values, which Arrow can gather with bulk copies."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _top_k_hits(hits: Hits, k: int) -> Hits:
    hits = take_rows(hits, np.lexsort((hits.doc_id, -hits.score, hits.query)))
    row_idx = np.arange(len(hits.query))
    return take_rows(
        hits, row_idx - np.maximum.accumulate(row_idx * change_mask(hits.query)) < k
    )
