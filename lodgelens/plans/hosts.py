"""Host analytics: portfolios, local market concentration and multi-account operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_permit_number
from lodgelens.operators.components import connected_components, with_component
from lodgelens.operators.joins import (
    join_null_safe,
    union_by_name,
    with_group_aggregates,
)
from lodgelens.schemas import NEIGHBOURHOOD_KEY
from lodgelens.storage.scratch import checkpointed


def compute_host_portfolios(listings: DataFrame) -> DataFrame:
    """Compute each host's portfolio size and geographic coverage across all cities and snapshots."""
    return (
        listings.filter("host_id IS NOT NULL")
        .groupBy("host_id")
        .agg(
            F.count_distinct("listing_id").alias("host_listing_count"),
            F.count_distinct("city").alias("city_count"),
            F.count_distinct(*NEIGHBOURHOOD_KEY).alias("neighbourhood_count"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )


def compute_local_concentration(observations: DataFrame) -> DataFrame:
    """Compute top host share and Herfindahl index per neighbourhood from local listing counts."""
    market_key = [*NEIGHBOURHOOD_KEY, "snapshot_date"]
    counts_by_host = (
        observations.filter("host_id IS NOT NULL")
        .groupBy(*market_key, "host_id")
        .count()
    )
    listing_count = F.col("count")
    total = F.sum(listing_count)
    return counts_by_host.groupBy(*market_key).agg(
        total.alias("listing_count"),
        F.count("*").alias("host_count"),
        F.min_by("host_id", F.struct(-listing_count, "host_id")).alias("top_host_id"),
        (F.max(listing_count) / total).alias("top_host_share"),
        (F.sum(listing_count**2) / total**2).alias("hhi"),
        (F.sum(F.when(listing_count > 1, listing_count).otherwise(0)) / total).alias(
            "multi_host_share"
        ),
    )


def group_hosts_by_operator(listings: DataFrame) -> DataFrame:
    """Group host accounts into operators when they share a listing, or a permit within a city.

    Each host is linked only to the smallest host id sharing the listing or permit, so the edge
    count grows linearly rather than quadratically when many accounts use the same permit.
    """
    host_listings = checkpointed(
        listings.filter("host_id IS NOT NULL")
        .selectExpr(
            "host_id",
            "listing_id",
            "city",
            f"{parse_permit_number('license')} AS permit",
        )
        .distinct()
    )
    host_assets = union_by_name(
        [
            host_listings.filter("listing_id IS NOT NULL").select(
                "host_id", "listing_id"
            ),
            host_listings.filter("permit IS NOT NULL").select(
                "host_id", "permit", "city"
            ),
        ]
    )
    min_host_id = F.min("host_id").alias("first_holder")
    edges = with_group_aggregates(
        host_assets, ["listing_id", "permit", "city"], min_host_id
    )
    components = connected_components(
        edges.selectExpr("host_id AS a", "first_holder AS b")
    )
    members = checkpointed(
        with_component(host_listings, "host_id", components).selectExpr(
            "host_id", "component AS operator_id", "listing_id"
        )
    )
    operators = members.groupBy("operator_id").agg(
        F.count_distinct("host_id").alias("operator_hosts"),
        F.count_distinct("listing_id").alias("operator_listings"),
    )
    hosts = members.select("host_id", "operator_id").distinct()
    return join_null_safe(hosts, operators, ["operator_id"])
