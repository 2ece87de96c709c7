"""Build a shuffled, tokenised training dataset from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. Results are
checkpointed to shared storage, so losing an executor requires recomputing at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lodgelens.llm import bpe, line_dedup, mixing, near_dedup, queries
from lodgelens.llm.frames import pack_columns, read_table, unpack_columns
from lodgelens.session import build_session
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match a labelled language."""
    return queries.fit_languages(docs).keep_identified(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many sources, then drop any documents left empty."""
    cleaned_df = line_dedup.remove_boilerplate(
        pack_columns(docs, "doc_id", "text", "source")
    )
    cleaned_df = cleaned_df.filter(r"btrim(text, ' \t\r\n') != ''")
    return unpack_columns(cleaned_df, text="text", n_chars="bigint(length(text))")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch using the target source weights. Repeats keep their ``doc_id``."""
    return unpack_columns(
        mixing.mix_sources(pack_columns(docs, "doc_id", "text", "source"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ids and a checksum of the decoded text."""
    tokenizer_path = queries.get_tokenizer_path()
    return bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--save", required=True, help="new folder for the token ids, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.save)
