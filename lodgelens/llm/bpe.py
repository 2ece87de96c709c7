"""Byte-pair encoding and decoding with a given vocabulary. Requires no shuffle.

Each task splits its texts into pieces at word boundaries, deduplicates the pieces, applies the
merges in bulk with a ``PairIndex``, and reassembles the documents from the pieces' token ids.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.arrays import to_flat_bytes, rebatch_texts, from_flat_bytes
from lodgelens.llm.bpe_vocabulary import Vocabulary, find_safe_boundaries
from lodgelens.llm.frames import VALID_TEXT, limit_arrow_batch_size
from lodgelens.llm.pair_index import PairIndex

_BATCH_BYTES = 8 * 2**20
# Approximate number of pieces whose token ids a task caches between batches.
_KNOWN_PIECES = 2**19
_OUTPUT_ROWS = 256


def encode(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Encode ``text`` into an ``ids`` column, without special tokens, padding or truncation.

    The ids match the ``tokenizers`` library; an added token that appears in the text maps to its
    own id. Null or empty text produces no ids. Only the driver needs the tokenizer file.
    """
    vocab_broadcast = _broadcast_vocabulary(docs, tokenizer_path)

    @F.arrow_udf("array<int>")
    def token_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(cloudpickle.loads(vocab_broadcast.value))
        for batch in rebatch_texts(texts, _BATCH_BYTES):
            yield from encoder.encode(batch)

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for every use of the ids.
    encode_udf = token_ids.asNondeterministic()
    return limit_arrow_batch_size(docs).withColumn(
        "ids", encode_udf(F.expr(VALID_TEXT))
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    If the file defines no decoder, tokens are joined with spaces, as in the ``tokenizers`` library.
    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    vocab_broadcast = _broadcast_vocabulary(encoded_df, tokenizer_path)

    @F.arrow_udf("string")
    def token_text(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(cloudpickle.loads(vocab_broadcast.value).decode, ids)

    ids = F.col("ids").try_cast("array<int>")
    return limit_arrow_batch_size(encoded_df).withColumn("decoded", token_text(ids))


class Encoder:
    """Per-task encoder that caches token ids and applies merges only to uncached pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of ``texts`` in batches of at most ``_OUTPUT_ROWS`` rows."""
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = np.append(find_safe_boundaries(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = min(len(self._pieces), _KNOWN_PIECES)
        pieces = pa.concat_arrays(
            [self._pieces[:num_cached], from_flat_bytes(data, boundaries)]
        ).dictionary_encode()
        self._pieces = pieces.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], self._merged(self._pieces[num_cached:])]
        )

        first_piece_idx = num_cached + np.searchsorted(boundaries, text_offsets)
        for batch_start in range(0, len(texts), _OUTPUT_ROWS):
            offsets = first_piece_idx[batch_start : batch_start + _OUTPUT_ROWS + 1]
            ids = self._ids.take(pieces.indices[offsets[0] : offsets[-1]])
            yield pa.ListArray.from_arrays(
                ids.offsets.take(offsets - offsets[0]), ids.values
            )

    def _merged(self, pieces: pa.Array) -> pa.ListArray:
        piece_texts = pieces.to_numpy(zero_copy_only=False).tolist()
        symbols, word_offsets, piece_offsets = self._vocabulary.symbols(piece_texts)
        ids, token_offsets = PairIndex(
            symbols, word_offsets, self._vocabulary.table
        ).merge_all()
        return pa.ListArray.from_arrays(token_offsets[piece_offsets], ids)


def _broadcast_vocabulary(rows: DataFrame, tokenizer_path: str | Path) -> Broadcast:
    """Broadcast the vocabulary, pickled with its code. Its size is independent of the data."""
    vocabulary = Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))
    return rows.sparkSession.sparkContext.broadcast(cloudpickle.dumps(vocabulary))
