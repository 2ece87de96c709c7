"""Streaming aggregations that remain exact with late or out-of-order records.

No watermarks are used, since late data is always accepted. Batch DataFrames are also supported.
"""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lodgelens.operators.joins import union_by_name
from lodgelens.plans.facts import build_row_aggregations, with_year_month
from lodgelens.plans.listings import HAS_VALID_COORDINATES, cast_numeric_sql
from lodgelens.schemas import NEIGHBOURHOOD_MONTH_KEY
from lodgelens.storage.folder import Folder
from lodgelens.storage.keyed_table import KeyedTable

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_KEY = ("city", "listing_id")
WINDOW_KEY = ("delivery_id", "city", "window_start")


def aggregate_neighborhood_month(silver_df: DataFrame) -> DataFrame:
    """Compute the neighbourhood-month fact table, keyed by ``NEIGHBOURHOOD_MONTH_KEY``."""
    df = _with_first_occurrences(
        with_year_month(silver_df), NEIGHBOURHOOD_MONTH_KEY, "listing_id"
    )
    groups = df.groupBy(*NEIGHBOURHOOD_MONTH_KEY)
    return groups.agg(
        F.count("sighted").alias("listing_count"), *build_row_aggregations()
    )


def aggregate_listing_state(clean_df: DataFrame) -> DataFrame:
    """Compute the date range, snapshot and host counts, and review gain per ``LISTING_KEY``."""
    # Break ties on the first and last snapshot dates by taking the highest review count.
    day = F.unix_date("snapshot_date")
    first_reviews = F.max(F.struct(-day, "number_of_reviews"))["number_of_reviews"]
    last_reviews = F.max(F.struct(day, "number_of_reviews"))["number_of_reviews"]
    df = _with_first_occurrences(
        clean_df.filter("listing_id IS NOT NULL"), LISTING_KEY, "host_id"
    )
    return df.groupBy(*LISTING_KEY).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.size(F.collect_set("snapshot_date")).cast("bigint").alias("snapshots"),
        F.count("sighted").alias("hosts"),
        first_reviews.alias("first_reviews"),
        last_reviews.alias("last_reviews"),
        F.try_subtract(last_reviews, first_reviews).alias("review_gain"),
    )


def delivery_quality(deliveries: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Count raw records, invalid or missing values, and duplicate IDs per ``WINDOW_KEY``.

    ``sent_at`` has no time zone, so the session time zone does not affect window assignment.
    """
    records_df = deliveries.withColumn(
        "window", F.window("sent_at", window)
    ).selectExpr(
        "delivery_id",
        "city",
        "window.start AS window_start",
        f"{cast_numeric_sql('id')} AS listing_id",
        f"{HAS_VALID_COORDINATES} AS located",
        f"{cast_numeric_sql('estimated_revenue_l365d')} AS revenue",
    )
    row_count = F.count("located")
    return (
        _with_first_occurrences(records_df, WINDOW_KEY, "listing_id")
        .groupBy(*WINDOW_KEY)
        .agg(
            row_count.alias("row_count"),
            F.count_if(~F.col("located")).alias("bad_coordinates"),
            (row_count - F.count("listing_id")).alias("missing_ids"),
            (row_count - F.count("revenue")).alias("missing_revenue"),
            (F.count("listing_id") - F.count("sighted")).alias("repeated_ids"),
        )
    )


def upsert_into(
    totals_df: DataFrame, table: KeyedTable, checkpoint: Folder
) -> DataStreamWriter:
    """Build a writer that upserts each batch's updated groups. Replayed batches are ignored."""
    writer = totals_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return writer.option("checkpointLocation", checkpoint.path)


def _with_first_occurrences(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Append a marker row (keys and ``sighted``) for each distinct non-null value in a group.

    Streams do not support distinct counts, and a set per group would put all IDs of a hot key into
    one state entry. Here each ID has its own small entry, and ``count(sighted)`` is exact.
    """
    values_df = df.filter(F.isnotnull(column)).select(
        *keys, F.col(column).alias("sighted")
    )
    # Streaming dropDuplicates shuffles every duplicate, so deduplicate map-side first.
    partially_deduped_df = values_df.mapInArrow(
        _deduplicate_within_batches, values_df.schema
    )
    return union_by_name([df, partially_deduped_df.dropDuplicates()])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
