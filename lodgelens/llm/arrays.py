"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", bound=tuple)

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 256

# Splitting uses several bytes of memory per input byte, so it runs in batches of this size.
_SPLIT_BYTES = 2**19
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split one or more texts into lowercase words (runs of letters, marks and digits)."""
    word_batches, word_counts = zip(
        *map(_extract_words, rebatch_texts([texts], _SPLIT_BYTES))
    )
    encoded = pa.concat_arrays(word_batches).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(word_counts)),
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    data, text_offsets = to_flat_bytes(normalized)
    is_word_byte = _IS_WORD_BYTE[data]
    follows_word = np.concatenate([[False], is_word_byte])
    follows_word[text_offsets] = False
    is_start = is_word_byte & ~follows_word[:-1]
    word_bytes = data[is_word_byte]
    words = from_flat_bytes(
        word_bytes, np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes))
    )
    return words, np.diff(np.searchsorted(np.flatnonzero(is_start), text_offsets))


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' contiguous bytes, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of ``text``, never splitting a text."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            row_count = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, batch.num_rows
            )
            pending.append(batch.slice(0, row_count))
            batch = batch.slice(row_count)
            remaining_bytes = remaining_bytes - cumulative_bytes[row_count - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_texts(texts: Iterable[pa.Array], target_bytes: int) -> Iterator[pa.Array]:
    """Apply ``rebatch`` to a single text column."""
    batches = (pa.record_batch({"text": chunk}) for chunk in texts)
    return (batch["text"] for batch in rebatch(batches, target_bytes))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position covered by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudo-random permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def take_rows(rows: Rows, indexer: np.ndarray | slice) -> Rows:
    """Select rows from a named tuple of equal-length arrays by indices, mask or slice."""
    return type(rows)(*(column[indexer] for column in rows))


def concat_rows(*batches: Rows) -> Rows:
    """Concatenate the rows of named tuples of equal-length arrays."""
    return type(batches[0])(*map(np.concatenate, zip(*batches)))
