"""Incrementally maintain the current-state and history (SCD Type 2) tables for listings.

Each merge reads the existing rows for the incoming listings and writes only the changed rows.
Merges are idempotent and order-independent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.plans.lifecycle import listing_history_window
from lodgelens.storage.folder import Folder
from lodgelens.storage.keyed_table import KeyedTable
from lodgelens.storage.scratch import checkpointed

# Listing state columns, in comparison order. The record that sorts highest is the latest.
_STATE_COLUMNS = {
    "snapshot_date": "date",
    "delivery_id": "bigint",
    "last_scraped": "string",
    "city": "string",
    "host_id": "bigint",
    "room_type": "string",
    "number_of_reviews": "bigint",
    "estimated_revenue_l365d": "double",
}

# A change in any of these columns starts a new version in a listing's history.
_TRACKED_COLUMNS = {"host_id": "bigint", "room_type": "string", "accommodates": "int"}


def current_table(folder: Folder) -> KeyedTable:
    """Return the table holding each listing's latest record and first-seen date across cities."""
    schema = {"listing_id": "bigint", **_STATE_COLUMNS, "first_seen": "date"}
    return KeyedTable(folder, schema, ["listing_id"])


def upsert_current(table: KeyedTable, cleaned_df: DataFrame) -> None:
    """Upsert cleaned listings. A late-arriving older snapshot can only update ``first_seen``."""
    if "delivery_id" not in cleaned_df.columns:
        cleaned_df = cleaned_df.withColumn("delivery_id", F.lit(None).cast("bigint"))
    incoming_df = _get_latest_records(
        cleaned_df.filter("listing_id IS NOT NULL").withColumn(
            "first_seen", F.col("snapshot_date")
        )
    )
    if not table.exists():
        table.upsert(incoming_df)
        return
    incoming_df = checkpointed(incoming_df)
    existing_df = table.read().join(incoming_df, "listing_id", "left_semi")
    table.merge(existing_df, _get_latest_records(existing_df.unionByName(incoming_df)))


def history_table(folder: Folder) -> KeyedTable:
    """Return the history table, with one row per listing version.

    ``seen_on`` stores the observation dates so that a late-arriving snapshot can split a version.
    """
    schema = {
        "city": "string",
        "listing_id": "bigint",
        "version": "int",
        **_TRACKED_COLUMNS,
        "valid_from": "date",
        "valid_to": "date",
        "snapshots": "bigint",
        "seen_on": "array<date>",
    }
    return KeyedTable(folder, schema, ["listing_id", "city", "version"])


def merge_history(table: KeyedTable, observations_df: DataFrame) -> None:
    """Merge new or late-arriving snapshots into the history, closing and opening versions.

    An incoming observation replaces any existing one for the same listing and date.
    """
    listing_key = ["listing_id", "city"]
    incoming_df = observations_df.select(
        *listing_key, "snapshot_date", *_TRACKED_COLUMNS
    )
    if not table.exists():
        table.upsert(_versions(incoming_df))
        return
    incoming_df = checkpointed(incoming_df)
    existing_df = table.read().join(incoming_df, listing_key, "left_semi")
    previous_df = existing_df.selectExpr(
        *listing_key, "explode(seen_on) AS snapshot_date", *_TRACKED_COLUMNS
    )
    previous_df = previous_df.join(
        incoming_df, [*listing_key, "snapshot_date"], "left_anti"
    )
    table.merge(existing_df, _versions(previous_df.unionByName(incoming_df)))


def _get_latest_records(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("listing_id")
        .agg(
            F.max(F.struct(*_STATE_COLUMNS)).alias("state"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("listing_id", "state.*", "first_seen")
    )


def _versions(observations_df: DataFrame) -> DataFrame:
    history_window = listing_history_window()
    attributes = F.struct(*_TRACKED_COLUMNS)
    version_window = Window.partitionBy("listing_id", "city").orderBy("version")
    return (
        observations_df.withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(history_window))
        )
        .withColumn("version", F.count_if("changed").over(history_window).cast("int"))
        .groupBy("listing_id", "city", "version", *_TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.count("*").alias("snapshots"),
            F.sort_array(F.collect_list("snapshot_date")).alias("seen_on"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
    )
