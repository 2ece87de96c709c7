"""Document fingerprints as threshold-scaled sketches. Built-in functions only.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range (FracMinHash; Irber
and others, 2022). So it grows with its text, and all texts keep the same hashes of what they share.
That is what lets it estimate how much of a paragraph is in a book or in a whole corpus, where a
sketch of fixed size would have no hash of the paragraph left.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 8
SHINGLE_WORDS = 5

_HASH_RANGE = 2**63
_WORD = r"[\p{L}\p{M}\p{N}]+"


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text: the sorted, distinct, low hashes of its runs of words.

    Case and punctuation do not count. A text with fewer words than a shingle is one shingle, and
    one without words, such as a null or empty text, is hashed as it is. If no hash is low enough,
    the lowest stands in, so that no sketch is empty and short texts do not all look alike.
    """
    if min(scale, shingle_words) < 1:
        raise ValueError("the scale and the words of a shingle must be positive")
    text = F.coalesce(text, F.lit(""))

    def shingle_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: _hash(
                *(F.get(words, start + n) for n in range(shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array(_hash(text)))

    # Passing through a one-element array gives each step's result a name, so it is computed once.
    words = F.array(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0))
    return F.transform(
        F.transform(words, shingle_hashes), lambda hashes: _sample_hashes(hashes, scale)
    )[0]


def merge(a: Column | str, b: Column | str, scale: int = SCALE) -> Column:
    """The sketch of the shingles of both. A larger ``scale`` than theirs also thins it out."""
    return _sample_hashes(F.concat(a, b), scale)


def containment(part: Column | str, whole: Column | str) -> Column:
    """From two sketches, the estimated share of the first text's shingles that the second has."""
    return F.size(F.array_intersect(part, whole)) / F.size(part)


def jaccard(a: Column | str, b: Column | str) -> Column:
    """From two sketches, the estimated share of all their shingles that both texts have."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def sketch_to_hex(hashes: Column | str) -> Column:
    """A sketch as hexadecimal numbers between spaces."""
    return F.array_join(F.transform(hashes, lambda number: F.hex(number)), " ")


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of each row's ``text``. Equal texts get equal sketches."""
    return docs.withColumn("sketch", sketch("text", scale, shingle_words))


def merge_sketches(
    sketched: DataFrame, keys: Sequence[str] = (), scale: int = SCALE
) -> DataFrame:
    """The sketch of each group of rows, or of the corpus, as one row for each ``hash``.

    It grows with its group, so it is never gathered into an array. Stand-ins are left out.
    """
    hashes = sketched.select(*keys, F.explode("sketch").alias("hash"))
    return hashes.filter(_is_sampled_hash(F.col("hash"), scale)).distinct()


def estimate_containment(
    sketched: DataFrame, merged: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Per ``doc_id``, its estimated ``containment`` in all of a result of ``merge_by``.

    ``n_hashes`` says how many hashes the estimate rests on. With none it is null.
    """
    hashes = sketched.select("doc_id", F.explode("sketch").alias("hash")).distinct()
    found = hashes.join(
        merged.selectExpr("hash", "true AS is_found").distinct(), "hash", "left"
    )
    n_hashes = F.count_if(_is_sampled_hash(F.col("hash"), scale))
    return found.groupBy("doc_id").agg(
        n_hashes.alias("n_hashes"),
        F.try_divide(F.count("is_found"), n_hashes).alias("containment"),
    )


def _hash(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 1)


def _is_sampled_hash(number: Column, scale: int) -> Column:
    return number <= _HASH_RANGE // scale - 1


def _sample_hashes(hashes: Column, scale: int) -> Column:
    low = F.filter(hashes, lambda number: _is_sampled_hash(number, scale))
    return F.sort_array(F.array_union(low, F.array(F.array_min(hashes))))
