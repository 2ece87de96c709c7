"""Queries that run each text operator on the ``documents`` table with production parameters."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lodgelens.llm import bpe, licenses, line_dedup, mixing, near_dedup, suffix_dedup
from lodgelens.llm.frames import read_table
from lodgelens.llm.language import LanguageModel
from lodgelens.llm.search import SearchIndex

TOKENIZER_FILE = "word_bpe_49k.json"

# Hold out a quarter of the documents from training to evaluate the language model.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_languages(docs).identify(docs.select("doc_id", "text"))
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score", "bits_per_byte"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of base license phrases and all license labels for each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.word)) AS first_word",
        "bigint(array_max(phrases.word)) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    return line_dedup.remove_boilerplate(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, using each cluster's first document as ``class_id``."""
    clusters = near_dedup.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the rest."""
    return suffix_dedup.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches in the corpus, using every 20th document as a query."""
    docs = read_table(spark, data_dir, "documents")
    return SearchIndex.build(docs).search(docs.filter("doc_id % 20 = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    tokenizer_path = get_tokenizer_path(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model, excluding the held-out documents."""
    return LanguageModel.fit(docs.filter(f"NOT {HELD_OUT}"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
