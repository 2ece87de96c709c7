"""Near-duplicate criteria and the Arrow tasks for MinHash LSH banding and pair verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lodgelens.llm.arrays import rebatch, splitmix64
from lodgelens.llm.bag_minhash import build_shingle_bags, compute_signatures
from lodgelens.operators.components import union_find

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 2**20
_TOKENS_PER_BATCH = 2048


@dataclass(frozen=True)
class Resemblance:
    """Matches texts whose shingle bags have weighted Jaccard similarity of at least ``threshold``.

    Two texts are a candidate pair if their signatures agree in all ``band_slots`` slots of any of
    the ``bands``. With the defaults, the false negative rate is 3 in a million at similarity 0.8,
    and below 1 in 100 million at 0.85 or higher.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                f"{self} needs a threshold above 0, up to 1, and positive counts"
            )

    def with_buckets(self, batches: Batches) -> Batches:
        """Replace ``text`` with LSH ``buckets``: one hash per band, or null if it has no words."""
        for batch in rebatch(batches, _BATCH_BYTES):
            bags = build_shingle_bags(batch["text"], self.shingle_words)
            signatures = compute_signatures(
                bags, batch.num_rows, self.bands * self.band_slots
            )
            # Round to float32 because the last bit of a logarithm can differ between CPUs.
            slots = signatures.astype(np.float32).view(np.uint32)
            slots = slots.reshape(-1, self.band_slots, self.bands)
            buckets = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
            for slot in range(self.band_slots):
                buckets = splitmix64(buckets + slots[:, slot])
            offsets = np.arange(0, buckets.size + 1, self.bands)
            is_empty = pa.array(np.isinf(signatures[:, 0]))
            lists = pa.ListArray.from_arrays(
                offsets, buckets.view(np.int64).ravel(), mask=is_empty
            )
            yield batch.drop_columns("text").append_column("buckets", lists)

    def as_tokens(self, batches: Batches) -> Batches:
        """Replace ``text`` with ``tokens``, one per shingle occurrence."""
        for batch in rebatch(batches, _BATCH_BYTES):
            tokens, offsets = self._tokens(batch["text"])
            lists = pa.ListArray.from_arrays(offsets, tokens.view(np.int64))
            yield batch.drop_columns("text").append_column("tokens", lists)

    def linked_pairs(self, batches: Batches) -> Batches:
        """Keep the pairs (``a``, ``b``) whose ``text`` and ``other_text`` meet the threshold."""
        for batch in rebatch(batches, _BATCH_BYTES):
            a_tokens, a_offsets = self._tokens(batch["text"])
            b_tokens, b_offsets = self._tokens(batch["other_text"])
            pairs = zip(
                np.split(a_tokens, a_offsets[1:-1]), np.split(b_tokens, b_offsets[1:-1])
            )
            overlap = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            is_match = self._suffices(overlap, np.diff(a_offsets), np.diff(b_offsets))
            yield batch.select(["a", "b"]).filter(is_match)

    def spanning_links(self, block: pa.Table) -> pa.Table:
        """Return the fewest edges that preserve the connected components of the similarity graph.

        ``block`` is a bounded table of ``node`` and ``text``. Overlaps are computed exactly, by
        multiplying the incidence matrix of texts and shared tokens by its transpose.
        """
        tokens, offsets = self._tokens(block["text"].combine_chunks())
        sizes = np.diff(offsets)
        order = np.argsort(tokens)
        doc_freqs = np.unique(tokens, return_counts=True)[1]
        row_idx = np.arange(len(sizes)).repeat(sizes)[order][
            (doc_freqs > 1).repeat(doc_freqs)
        ]
        shared_freqs = doc_freqs[doc_freqs > 1]
        col_idx = np.arange(len(shared_freqs)).repeat(shared_freqs)

        overlap = np.zeros((len(sizes), len(sizes)))
        for start in range(0, len(shared_freqs), _TOKENS_PER_BATCH):
            chunk = slice(*np.searchsorted(col_idx, [start, start + _TOKENS_PER_BATCH]))
            incidence = np.zeros(
                (len(sizes), col_idx[chunk][-1] - start + 1), np.float32
            )
            incidence[row_idx[chunk], col_idx[chunk] - start] = 1
            overlap += incidence @ incidence.T

        nodes = block["node"].to_numpy()
        edges = np.nonzero(np.triu(self._suffices(overlap, sizes[:, None], sizes), 1))
        roots = nodes[union_find(*edges, len(nodes))]
        return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_idx, tokens = build_shingle_bags(texts, self.shingle_words).occurrences()
        return tokens, np.searchsorted(text_idx, np.arange(len(texts) + 1))

    def _suffices(
        self, overlap: np.ndarray, a_size: np.ndarray, b_size: np.ndarray
    ) -> np.ndarray:
        return overlap / np.maximum(a_size + b_size - overlap, 1) >= self.threshold
