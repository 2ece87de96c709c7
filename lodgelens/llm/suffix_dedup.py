"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Sample suffixes so that every duplicate contains at least one (``suffix_sample``). Suffixes whose
   key (leading bytes) is unique in the corpus cannot be part of a duplicate and are never shuffled.
2. Each task sorts its remaining suffixes and emits one front-coded run per key bucket. Duplicates
   within a task are resolved locally.
3. Merge each bucket's runs with a loser tree (``suffix_runs``). The longest common prefix (LCP)
   lengths from the merge identify equal windows.

The bucket count scales with the data. A hot key that would overflow a bucket on its own is not
sampled: all suffixes around it are sorted, and partitioned by a hash of their whole window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.llm.arrays import (
    change_mask,
    to_flat_bytes,
    concat_ranges,
    rebatch,
    take_rows,
)
from lodgelens.llm.frames import TEXT, limit_arrow_batch_size, let
from lodgelens.llm.suffix_runs import Run, front_coded, merge_runs, sort_strings
from lodgelens.llm.suffix_sample import Anchors, Spans, SuffixSample
from lodgelens.operators.sizing import task_count
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet

MIN_BYTES = 100
BUCKET_SUFFIXES = 50_000

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 8 * 2**20
_TEXT_KEY = ["place", "text_hash"]
# Each row is one run for a bucket. Rows with empty lcps hold resolved spans that bypass the merge.
_RUN_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "lcps": pa.binary(), "tails": pa.binary()}
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or a smaller offset in the same text. Occurrences
    may overlap but never cross text boundaries. For each row, returns ``doc_id``, the UTF-8 length
    ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive ``end``) and the ``kept``
    bytes, which may contain partial characters. Duplicate rows count as one text and get the same
    result. Different texts sharing a ``doc_id`` are ordered by hash; a null ``doc_id`` sorts last.
    """
    sampler = SuffixSample(min_bytes)
    texts = limit_arrow_batch_size(docs).selectExpr(
        f"coalesce(bigint(doc_id), {2**63 - 1}) AS place",
        f"xxhash64({TEXT}) AS text_hash",
        "doc_id",
        f"binary({TEXT}) AS text",
    )
    keys_by_text, n_suffixes = _find_repeated_keys(texts, sampler, bucket_suffixes)
    n_tasks = task_count(docs.sparkSession)
    sorter = _SuffixSorter(
        sampler,
        max(4 * n_tasks, math.ceil(n_suffixes / bucket_suffixes)),
        bucket_suffixes,
    )

    # Both joins use the same columns and join key, so Spark shuffles the texts only once.
    runs = texts.join(keys_by_text.hint("shuffle_hash"), _TEXT_KEY, "left").mapInArrow(
        sorter.send, "bucket long, lcps binary, tails binary"
    )
    buckets = runs.repartition(sorter.buckets // 4, "bucket").groupBy("bucket")
    spans = buckets.applyInArrow(
        lambda group: sorter.merge(group),
        "place long, text_hash long, start long, end long",
    )
    joined = texts.join(_merge_spans(spans).hint("shuffle_hash"), _TEXT_KEY, "left")

    segments_sql = """zip_with(array_prepend(removed.end, 0L), array_append(removed.start, length(bytes)),
        (start, end) -> string(substring(bytes, start + 1, end - start)))"""
    deduped_sql = let("bytes", "text", f"binary(array_join({segments_sql}, ''))")
    return joined.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "coalesce(removed, array()) AS removed",
        f"if(removed IS NULL, text, {deduped_sql}) AS kept",
    )


def _find_repeated_keys(
    texts: DataFrame, sampler: SuffixSample, hot_threshold: int
) -> tuple[DataFrame, int]:
    """Return each text's repeated ``keys`` (hot keys in ``crowded``) and a suffix count estimate."""

    def extract_keys(batches: Batches) -> Batches:
        for batch in rebatch(batches, _BATCH_BYTES // 4):
            data, offsets = to_flat_bytes(batch["text"])
            anchors = sampler.anchors(data, offsets)
            keys = pa.ListArray.from_arrays(
                np.searchsorted(anchors.first, offsets), anchors.key
            )
            yield batch.select(_TEXT_KEY).append_column("keys", keys)

    is_hot_key = F.col("count") > hot_threshold
    with ScratchSpace(texts.sparkSession) as scratch:
        keys = texts.mapInArrow(
            extract_keys, "place long, text_hash long, keys array<long>"
        )
        keys = keys.select(*_TEXT_KEY, F.explode("keys").alias("key"))
        repeated_keys = scratch.write(keys.groupBy("key").count().filter("count > 1"))
        max_suffixes = F.col("count") * F.when(is_hot_key, sampler.length).otherwise(1)
        n_suffixes = repeated_keys.agg(F.sum(max_suffixes)).first()[0] or 0
        keys_by_text = keys.join(repeated_keys.hint("shuffle_hash"), "key").groupBy(
            *_TEXT_KEY
        )
        keys_by_text = keys_by_text.agg(
            F.collect_set(F.when(~is_hot_key, F.col("key"))).alias("keys"),
            F.collect_set(F.when(is_hot_key, F.col("key"))).alias("crowded"),
        )
        return materialize_to_parquet(keys_by_text), n_suffixes


@dataclass(frozen=True)
class _SuffixSorter:
    """The map side (``send``) and reduce side (``merge``) of the suffix shuffle."""

    sample: SuffixSample
    buckets: int
    suffixes_at_a_time: int

    def send(self, batches: Batches) -> Batches:
        candidate_batches = (
            batch.filter(pc.is_valid(batch["keys"])) for batch in batches
        )
        for batch in rebatch(candidate_batches, _BATCH_BYTES):
            anchors = self.sample.anchors(*to_flat_bytes(batch["text"]))
            for chunk in _filter_anchors(
                anchors, batch["keys"], self.suffixes_at_a_time
            ):
                yield self._parcels(self._records(batch, chunk), chunk.key)
            hot_chunk_size = math.ceil(self.suffixes_at_a_time / self.sample.length)
            for chunk in _filter_anchors(anchors, batch["crowded"], hot_chunk_size):
                starts = concat_ranges(chunk.first, chunk.last - chunk.first + 1)
                strings = self._records(batch, Anchors(starts, starts, starts, starts))
                partition_keys = map(
                    xxhash.xxh32_intdigest, strings[:, : self.sample.length]
                )
                yield self._parcels(strings, np.fromiter(partition_keys, np.int64))

    def merge(self, group: pa.Table) -> pa.Table:
        payloads = list(map(Run, group["lcps"].to_pylist(), group["tails"].to_pylist()))
        span_bytes = b"".join(payload.tails for payload in payloads if not payload.lcps)
        spans = np.frombuffer(span_bytes, "<i8").reshape(-1, len(Spans._fields)).T
        if runs := [payload for payload in payloads if payload.lcps]:
            spans = np.hstack(
                [spans, self.sample.repeats(*merge_runs(runs, self.sample.width))]
            )
        return pa.table(Spans(*spans)._asdict())

    def _records(self, batch: pa.RecordBatch, anchors: Anchors) -> np.ndarray:
        data, offsets = to_flat_bytes(batch["text"])
        text_spans = Spans(
            *(batch[name].to_numpy() for name in _TEXT_KEY), offsets[:-1], offsets[1:]
        )
        text_idx = np.searchsorted(offsets, anchors.position, "right") - 1
        return self.sample.records(data, anchors, take_rows(text_spans, text_idx))

    def _parcels(
        self, strings: np.ndarray, partition_keys: np.ndarray
    ) -> pa.RecordBatch:
        order, lcps = sort_strings(strings)
        is_first, duplicate_spans = self.sample.split_copies(strings[order], lcps)
        order = order[is_first]
        order = order[np.argsort(partition_keys[order] % self.buckets, kind="stable")]
        buckets = partition_keys[order] % self.buckets
        starts = np.flatnonzero(change_mask(buckets))
        runs = map(front_coded, np.split(strings[order], starts[1:]))
        rows = [(bucket, *run) for bucket, run in zip(buckets[starts], runs)]
        if span_bytes := np.column_stack(duplicate_spans).astype("<i8").tobytes():
            rows.append(
                (xxhash.xxh32_intdigest(span_bytes) % self.buckets, b"", span_bytes)
            )
        return pa.record_batch(list(map(list, zip(*rows))), schema=_RUN_SCHEMA)


def _filter_anchors(
    anchors: Anchors, keys: pa.ListArray, chunk_size: int
) -> Iterator[Anchors]:
    """Yield chunks of the anchors whose key appears in any list in ``keys``."""
    match_idx = np.flatnonzero(pc.is_in(anchors.key, keys.flatten()))
    for start in range(0, len(match_idx), chunk_size):
        yield take_rows(anchors, match_idx[start : start + chunk_size])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted ``removed`` array."""
    window = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    merged = spans.withColumn("run", F.count_if("opens").over(window)).groupBy(
        *_TEXT_KEY, "run"
    )
    merged = merged.agg(F.expr("struct(min(start) AS start, max(end) AS end) AS span"))
    return merged.groupBy(*_TEXT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("removed")
    )
