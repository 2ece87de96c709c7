"""Incrementally refresh silver and gold with new, late-arriving and corrected snapshots.

All functions in this module are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.jobs.lake import Lake
from lodgelens.operators.joins import join_null_safe, union_by_name
from lodgelens.operators.sizing import broadcast_if_small, filter_by_keys
from lodgelens.plans import facts
from lodgelens.plans.listings import clean_listings
from lodgelens.plans.silver import Geography, enrich_listings
from lodgelens.schemas import NEIGHBOURHOOD_KEY, SNAPSHOT_KEY
from lodgelens.storage.keyed_table import diff_by_key
from lodgelens.storage.scratch import ScratchSpace


def apply_deliveries(
    lake: Lake, deliveries_df: DataFrame, geography: Geography
) -> None:
    """Load delivered records into silver and refresh all three fact tables."""
    snapshots_df = refresh_silver(lake, deliveries_df, geography)
    refresh_neighborhood_month(lake, snapshots_df)
    refresh_listing_summary(lake, snapshots_df)
    refresh_host_summary(lake, snapshots_df)


def refresh_silver(
    lake: Lake, deliveries_df: DataFrame, geography: Geography
) -> DataFrame:
    """Overwrite each snapshot's partition with its latest delivery, unless already up to date.

    Only the deliveries being written are enriched, and unrelated partitions are not read or written.
    Returns the ``city`` and ``snapshot_date`` of every delivered snapshot with valid rows.
    """
    valid_df = geography.covered(clean_listings(deliveries_df.drop("sent_at")))
    incoming_ids_df = broadcast_if_small(
        valid_df.groupBy(*SNAPSHOT_KEY).agg(F.max("delivery_id").alias("delivery_id"))
    )
    snapshots_df = incoming_ids_df.select(*SNAPSHOT_KEY)
    existing_df = filter_by_keys(lake.silver.read(), snapshots_df)
    existing_ids_df = existing_df.groupBy(*SNAPSHOT_KEY).agg(
        F.max("delivery_id").alias("held_id")
    )
    newer_ids_df = (
        incoming_ids_df.join(existing_ids_df, list(SNAPSHOT_KEY), "left")
        .filter("held_id IS NULL OR held_id < delivery_id")
        .drop("held_id")
    )
    enriched_df = enrich_listings(
        filter_by_keys(valid_df, newer_ids_df), geography, by_city=True
    )
    lake.silver.replace_partitions(enriched_df, grouped=True)
    return snapshots_df


def refresh_neighborhood_month(lake: Lake, snapshots_df: DataFrame) -> DataFrame:
    """Recompute the snapshots' months and return the fact table with a ``refreshed`` flag.

    Other months in an affected city/year partition are carried over from the existing table.
    All other partitions are unchanged.
    """
    fact_table = lake.fact("fact_neighborhood_month")
    months_df = _get_snapshot_months(snapshots_df)
    silver_df = filter_by_keys(
        facts.with_year_month(lake.silver.read()), months_df
    ).drop("year", "month")
    affected_df = filter_by_keys(fact_table.read(), months_df.drop("month"))
    unchanged_df = affected_df.join(months_df, months_df.columns, "left_anti")
    fact_table.replace_partitions(
        facts.neighborhood_month(silver_df).unionByName(unchanged_df)
    )

    refreshed_df = months_df.distinct().withColumn("refreshed", F.lit(True))
    flagged_df = (
        fact_table.read()
        .join(refreshed_df, months_df.columns, "left")
        .fillna({"refreshed": False})
    )
    return flagged_df.select(*fact_table.schema, "refreshed")


def refresh_listing_summary(lake: Lake, snapshots_df: DataFrame) -> None:
    """Overwrite only the listing fact table's city/year partitions affected by the snapshots."""
    summary_df = facts.listing_summary(lake.silver.read())
    partition_keys_df = _get_snapshot_months(snapshots_df).drop("month")
    lake.fact("fact_listing_summary").replace_partitions(
        filter_by_keys(summary_df, partition_keys_df)
    )


def refresh_host_summary(lake: Lake, snapshots_df: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from these snapshots to the host fact table.

    Only these snapshots are read from silver, to update the stored per-listing counts. All groups
    are then recomputed from the counts, because host size is market-wide and the largest hosts
    appear in nearly every neighbourhood. The write is skipped if nothing changed. Returns the
    stored fact table with each group's pre-merge listing total and largest host size.
    """
    fact_table = lake.fact("fact_host_summary")
    previous_df = fact_table.read()
    with ScratchSpace(lake.folder.spark) as scratch:
        counts_df = _update_host_counts(lake, snapshots_df, scratch)
        updated_df = scratch.write(facts.summarise_hosts(counts_df))
        if not diff_by_key(previous_df, updated_df, NEIGHBOURHOOD_KEY).isEmpty():
            fact_table.revise(updated_df)
            previous_df = fact_table.read_previous()

    metric_exprs = (
        f"{name} AS previous_{name}" for name in ("total_listings", "largest_host_size")
    )
    previous_df = previous_df.selectExpr(*NEIGHBOURHOOD_KEY, *metric_exprs)
    return join_null_safe(fact_table.read(), previous_df, NEIGHBOURHOOD_KEY, "left")


def _update_host_counts(
    lake: Lake, snapshots_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Refresh the stored counts for these snapshots from silver and return all counts.

    One aggregation yields each key's old and new counts, so only changed keys are merged. The
    result is not read back from the table, which would repeat the merge-on-read join on every use.
    """
    if not lake.host_rows.exists():
        lake.host_rows.replace(facts.host_rows(lake.silver.read()))
        return lake.host_rows.read()
    dates_df = broadcast_if_small(
        snapshots_df.groupBy("city").agg(F.collect_set("snapshot_date").alias("dates"))
    )
    existing_df = lake.host_rows.read()
    affected_df = existing_df.join(dates_df, "city", "left_semi").withColumnRenamed(
        "rows", "old"
    )
    incoming_df = facts.host_rows(filter_by_keys(lake.silver.read(), snapshots_df))
    retained_counts = "filter(old, own -> NOT array_contains(dates, own.snapshot_date))"
    comparison_df = scratch.write(
        union_by_name([affected_df, incoming_df])
        .groupBy(*facts.HOST_ROWS_KEY)
        .agg(*(F.flatten(F.collect_list(name)).alias(name) for name in ("old", "rows")))
        .join(dates_df, "city")
        .selectExpr(
            *facts.HOST_ROWS_KEY,
            "old",
            f"sort_array(concat({retained_counts}, rows)) AS new",
        )
    )

    def select_counts(df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(*facts.HOST_ROWS_KEY, f"{column} AS rows").filter(
            "size(rows) > 0"
        )

    changed_df = comparison_df.filter("old != new")
    lake.host_rows.merge(
        select_counts(changed_df, "old"), select_counts(changed_df, "new")
    )
    return existing_df.join(dates_df, "city", "left_anti").unionByName(
        select_counts(comparison_df, "new")
    )


def _get_snapshot_months(snapshots_df: DataFrame) -> DataFrame:
    return facts.with_year_month(snapshots_df).select("city", "year", "month")
