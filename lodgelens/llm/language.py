"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language sample. The closer the
text is to that language, the fewer phrases are needed. The phrase count times log2(sample length)
estimates the encoding cost in bits, and the language with the lowest cost is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.arrays import lengths_to_offsets, to_flat_bytes, rebatch_texts
from lodgelens.llm.frames import (
    VALID_TEXT,
    limit_arrow_batch_size,
    pack_columns,
    unpack_columns,
)
from lodgelens.llm.suffix_automaton import Automaton, PhraseCounter, build_automaton

UNDETERMINED = "und"
SAMPLE_BYTES = 256 * 2**10
MIN_SCORE = 0.02

_EXCERPT_CHARS = 128
# Texts are parsed in full, in chunks of this many bytes. Each chunk starts a new phrase.
_CHUNK_BYTES = 256
_BATCH_BYTES = 2 * 2**20
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """A sample text for each language. Case, digits and ASCII punctuation are ignored."""

    samples: Mapping[str, bytes]

    @classmethod
    def fit(
        cls, train_df: DataFrame, sample_bytes: int = SAMPLE_BYTES
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``; rows with no label or no letters are not sampled.

        The ``sample_bytes`` budget is split equally between languages. Each sample consists of
        short excerpts of distinct texts, selected by hash so that duplicates do not dominate it.
        A task needs about 250 bytes of memory per sample byte.
        """
        train_df = train_df.selectExpr("string(lang) AS lang", f"{VALID_TEXT} AS text")
        train_df = train_df.filter("lang IS NOT NULL")
        doc_counts = dict(
            train_df.groupBy("lang").count().take(sample_bytes // _EXCERPT_CHARS + 1)
        )
        if not doc_counts:
            return cls({})
        bytes_per_lang = sample_bytes // len(doc_counts)
        if bytes_per_lang < _EXCERPT_CHARS:
            raise ValueError(
                f"{sample_bytes} bytes of sample are too few for so many languages"
            )

        excerpts: dict[str, list[str]] = {}
        for row in sorted(
            _sample_excerpts(train_df, doc_counts, bytes_per_lang).collect()
        ):
            excerpts.setdefault(row.lang, []).append(row.text)
        samples = {
            lang: _normalize_texts(pa.array([" ".join(texts)]))[0]
            for lang, texts in excerpts.items()
        }
        return cls(
            {
                lang: sample[:bytes_per_lang].tobytes()
                for lang, sample in samples.items()
            }
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to each row, using only ``text``.

        The score, from 0 to 1, is the fraction of bits the best language saves over the second
        best, or over literal encoding if there is only one language. It is near 0 for gibberish
        and for scripts absent from all samples. Ties are broken alphabetically. Texts without
        letters, and all texts if the model is empty, get ``und`` with score 0 and null bits.
        """
        languages = sorted(self.samples)
        # A phrase encodes a sample position or a literal byte, so even a tiny sample is not cheap.
        phrase_bits = np.log2([len(self.samples[lang]) + 256 for lang in languages])
        edges = [tuple(build_automaton(self.samples[lang])) for lang in languages]
        broadcast_automata = docs.sparkSession.sparkContext.broadcast(edges)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counters = [
                PhraseCounter(Automaton(*fields)) for fields in broadcast_automata.value
            ]
            for batch in rebatch_texts(texts, _BATCH_BYTES):
                yield _predict_languages(batch, languages, counters, phrase_bits)

        undetermined = F.expr(
            f"cast(struct('{UNDETERMINED}', 0, NULL) AS struct<{_PREDICTION_SCHEMA}>)"
        )
        df = pack_columns(limit_arrow_batch_size(docs), f"{VALID_TEXT} AS text")
        return unpack_columns(
            df.withColumn(
                "guess", predict_language("text") if languages else undetermined
            ),
            lang_pred="guess.lang_pred",
            score="guess.score",
            bits_per_byte="guess.bits_per_byte",
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the unchanged rows whose identified language scores at least ``min_score``."""
        predictions = self.identify(pack_columns(docs, "text"))
        is_confident = (F.col("score") >= min_score) & F.col(
            "bits_per_byte"
        ).isNotNull()
        return unpack_columns(predictions.filter(is_confident))


def _sample_excerpts(
    train_df: DataFrame, doc_counts: Mapping[str, int], bytes_per_lang: int
) -> DataFrame:
    """Sample up to twice ``bytes_per_lang`` characters per language.

    Languages with fewer texts get longer excerpts. Texts are hashed into a fixed number of buckets,
    and each bucket keeps the text with the lowest hash. Map-side aggregation prevents skew from
    large languages and heavily duplicated texts.
    """
    lengths = [
        max(_EXCERPT_CHARS, 2 * bytes_per_lang // count)
        for count in doc_counts.values()
    ]
    excerpt_chars = F.map_from_arrays(F.lit(list(doc_counts)), F.lit(lengths))[
        F.col("lang")
    ]
    text_hash = F.xxhash64("text")
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length("text") - excerpt_chars, F.lit(1))
    )
    excerpt = F.min(
        F.struct(
            text_hash.alias("lot"), F.substr("text", start, excerpt_chars).alias("text")
        )
    )
    docs_with_letters = train_df.filter(F.col("text").rlike(r"\p{L}"))
    buckets = docs_with_letters.groupBy(
        "lang", F.pmod(text_hash, F.lit(2 * bytes_per_lang // _EXCERPT_CHARS))
    )
    return buckets.agg(excerpt.alias("drawn")).select("lang", "drawn.*")


def _predict_languages(
    texts: pa.Array,
    languages: list[str],
    counters: list[PhraseCounter],
    phrase_bits: np.ndarray,
) -> pa.StructArray:
    data, offsets = _normalize_texts(texts)
    lengths = np.maximum(np.diff(offsets), 1)
    chunks, first_chunk = _to_chunk_matrix(data, offsets)
    phrase_counts = [
        np.add.reduceat(counter.count(chunks), first_chunk) for counter in counters
    ]
    costs = np.maximum(phrase_counts, 1) * phrase_bits[:, None] / lengths
    literal_costs = np.full(len(texts), phrase_bits.min())
    best, second_best = np.sort(np.vstack([costs, literal_costs]), axis=0)[:2]

    has_no_letters = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    lang_indices = np.where(has_no_letters, len(languages), costs.argmin(axis=0))
    columns = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(lang_indices),
        "score": np.where(has_no_letters, 0, 1 - best / second_best),
        "bits_per_byte": pa.array(best, mask=has_no_letters),
    }
    return pa.record_batch(columns).to_struct_array()


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of ASCII non-letters into one space.

    Leading runs are dropped. Returns the concatenated bytes and the text offsets.
    """
    data, offsets = to_flat_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    n_dropped = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.where(is_letter, data, ord(" "))[keep_mask], offsets - n_dropped


def _to_chunk_matrix(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded chunk per column, and each text's first column index."""
    chunk_offsets = lengths_to_offsets(np.diff(offsets) // _CHUNK_BYTES + 1)
    padded = np.full(chunk_offsets[-1] * _CHUNK_BYTES, PhraseCounter.PADDING, np.uint8)
    for target, start, end in zip(chunk_offsets * _CHUNK_BYTES, offsets, offsets[1:]):
        padded[target : target + end - start] = data[start:end]
    return np.ascontiguousarray(padded.reshape(-1, _CHUNK_BYTES).T), chunk_offsets[:-1]
