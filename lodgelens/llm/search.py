"""Exact top-k BM25 search that runs block-max WAND on each shard and merges the results.

Shards and query blocks are bounded in size and written to shared storage. Each task reads one of
each, so neither is shuffled or broadcast, however many there are. All shards score with corpus-wide
statistics, so merging their top-k results gives the exact global top-k.

Shards are searched in waves of increasing size. Each wave uses the k-th best scores of earlier
waves as thresholds, so it prunes from its first block and emits only hits that can reach the top-k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.arrays import ROW_BYTES, rebatch
from lodgelens.llm.block_max_wand import (
    INDEX_SCHEMA,
    Bm25,
    ShardSearch,
    build_inverted_index,
    vocabulary,
)
from lodgelens.llm.frames import VALID_TEXT, limit_arrow_batch_size
from lodgelens.operators.joins import top_n_per_group
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet

TOP_K = 10
SHARD_BYTES = 16 * 2**20

Batches = Iterator[pa.RecordBatch]

_WAVE_GROWTH_FACTOR = 8
_HIT_SCHEMA = "block long, query long, query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """A sharded inverted index with corpus-wide statistics. ``shards`` has one row per shard."""

    shards: DataFrame
    n_shards: int
    n_docs: int
    n_words: int
    shard_bytes: int

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> SearchIndex:
        """Index the lowercased words of each ``text``, with about ``shard_bytes`` of text per shard.

        Every row counts as a document, including duplicates and rows with no words. Only rows with
        a null ``doc_id`` are dropped, since results could not reference them.
        """
        shards = _build_index_shards(_select_texts(docs), shard_bytes).withColumns(
            {
                "lot": F.pmod(F.xxhash64("index.doc_ids"), F.lit(2**32)) / 2**32,
                "n_docs": F.size("index.doc_ids"),
                "n_words": F.expr(
                    "aggregate(index.lengths, 0L, (total, own) -> total + own)"
                ),
            }
        )
        shards = ScratchSpace(docs.sparkSession).write(shards, maxRecordsPerFile=1)
        totals = shards.agg(F.count("*"), F.sum("n_docs"), F.sum("n_words")).first()
        return cls(shards, *(total or 0 for total in totals), shard_bytes)

    def search(
        self, queries: DataFrame, k: int = TOP_K, bm25: Bm25 = Bm25()
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` has ``doc_id`` and ``text`` columns, and every word is a query term. A document
        must contain at least one term to match, so a query may have fewer than ``k`` hits, or none.
        An indexed query can match itself. Ties are broken by ``doc_id``. Duplicate queries each get
        their own results, and queries with a null ID are skipped.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        with ScratchSpace(spark) as scratch:
            blocks = self._query_blocks(scratch, queries)
            top_hits = spark.createDataFrame([], f"{_HIT_SCHEMA}, place int").limit(0)
            for low, high in pairwise(self._wave_bounds()):
                if low:
                    blocks = scratch.write(
                        _with_score_thresholds(blocks, top_hits, k), maxRecordsPerFile=1
                    )
                wave = self.shards.filter((F.col("lot") >= low) & (F.col("lot") < high))
                hits = top_hits.drop("place").unionByName(
                    self._hits(wave, blocks, k, bm25)
                )
                order = [F.desc("score"), "doc_id"]
                top_hits = scratch.write(
                    top_n_per_group(hits, ["block", "query"], order, k)
                )
            return materialize_to_parquet(
                top_hits.selectExpr("query_id", "place AS rank", "doc_id", "score")
            )

    def _wave_bounds(self) -> list[float]:
        """Return the ``lot`` boundaries of the waves, sized so the first has only a few shards."""
        steps = int(math.log(max(self.n_shards / 4, 1), _WAVE_GROWTH_FACTOR))
        return [0, *(_WAVE_GROWTH_FACTOR**-step for step in range(steps, -1, -1))]

    def _query_blocks(self, scratch: ScratchSpace, queries: DataFrame) -> DataFrame:
        """Build an inverted index per query block, with the corpus-wide ``idf`` of its terms."""
        texts = scratch.write(_select_texts(queries))
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
        )
        texts = texts.repartition(math.ceil(total_bytes / self.shard_bytes))
        blocks = _build_index_shards(texts, self.shard_bytes)
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
        blocks = scratch.write(blocks, maxRecordsPerFile=1)

        shard_terms = self.shards.select("index").mapInArrow(
            _extract_vocabularies, "term string, holders long"
        )
        doc_freqs = shard_terms.groupBy("term").agg(F.sum("holders").alias("n"))
        query_terms = blocks.selectExpr(
            "block", "posexplode(split(index.terms, ' ')) AS (number, term)"
        )
        query_terms = query_terms.join(doc_freqs, "term", "left").fillna({"n": 0})
        idf = F.log1p((self.n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias(
            "idf"
        )
        ordered_idf = F.sort_array(F.collect_list(F.struct("number", idf))).idf
        with_idf = blocks.join(
            query_terms.groupBy("block").agg(ordered_idf.alias("idf")), "block"
        )
        empty_thresholds = F.array().cast("array<struct<query long, score double>>")
        return scratch.write(
            with_idf.withColumn("floors", empty_thresholds), maxRecordsPerFile=1
        )

    def _hits(
        self, shards: DataFrame, blocks: DataFrame, k: int, bm25: Bm25
    ) -> DataFrame:
        """Cross join the shards with the query blocks and return the hits for each pair."""
        avg_doc_length = self.n_words / self.n_docs if self.n_words else 1

        def search_shards(batches: Batches) -> Batches:
            for task in (row for batch in batches for row in batch.to_struct_array()):
                query_ids = task["index"]["doc_ids"].values
                query_idx, kth_scores = task["floors"].values.flatten()
                thresholds = np.zeros(len(query_ids))
                thresholds[query_idx.to_numpy()] = kth_scores
                idf = task["idf"].values.to_numpy()
                searcher = ShardSearch(
                    task["shard"], task["index"], idf, avg_doc_length, bm25
                )
                hits = searcher.top(k, thresholds)
                block_ids = pa.repeat(task["block"], len(hits.query))
                columns = [
                    block_ids,
                    hits.query,
                    query_ids.take(hits.query),
                    hits.doc_id,
                    hits.score,
                ]
                yield pa.record_batch(
                    columns, ["block", "query", "query_id", "doc_id", "score"]
                )

        tasks = shards.selectExpr("index AS shard").join(
            blocks.hint("shuffle_replicate_nl")
        )
        return tasks.mapInArrow(search_shards, _HIT_SCHEMA)


def _select_texts(docs: DataFrame) -> DataFrame:
    texts = limit_arrow_batch_size(docs).selectExpr(
        "bigint(doc_id) doc_id", f"{VALID_TEXT} AS text"
    )
    return texts.filter("doc_id IS NOT NULL")


def _build_index_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    def index_partition(batches: Batches) -> Batches:
        # Merge a small remainder into the previous shard, since each shard adds per-query overhead.
        buffer = []
        for batch in rebatch(batches, shard_bytes // 4):
            buffer.append(batch)
            if len(buffer) > 6:
                yield build_inverted_index(pa.concat_batches(buffer[:4]))
                del buffer[:4]
        if buffer:
            yield build_inverted_index(pa.concat_batches(buffer))

    return texts.mapInArrow(index_partition, INDEX_SCHEMA).selectExpr(
        "struct(*) AS index"
    )


def _extract_vocabularies(batches: Batches) -> Batches:
    return (vocabulary(index) for batch in batches for index in batch["index"])


def _with_score_thresholds(blocks: DataFrame, top_hits: DataFrame, k: int) -> DataFrame:
    kth_scores = top_hits.filter(F.col("place") == k).groupBy("block")
    kth_scores = kth_scores.agg(
        F.collect_list(F.struct("query", "score")).alias("raised")
    )
    joined = blocks.join(kth_scores, "block", "left")
    return joined.withColumn("floors", F.coalesce("raised", "floors")).drop("raised")
