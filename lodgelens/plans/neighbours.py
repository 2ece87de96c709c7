"""Proximity searches for each current listing's competitors and comparables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import sphere
from lodgelens.operators.joins import top_n_per_group, join_null_safe
from lodgelens.operators.proximity import (
    MAX_LEAF_LOCATIONS,
    LOCATION_KEY,
    LocationTree,
    aggregate_by_location,
)
from lodgelens.storage.scratch import checkpointed

# Width of a magnitude bucket in powers of two. About 100 buckets cover the range of a double.
_MAGNITUDE_BITS = 20


def count_competitors(
    current_listings: DataFrame,
    radius: float = 500,
    leaf_spots: int = MAX_LEAF_LOCATIONS,
) -> DataFrame:
    """Count other listings within ``radius`` metres: in total, same room type and same host.

    Each count uses a separate search scope. Co-located listings are aggregated to one location per
    scope, however many listings, hosts and room types there are, avoiding a listing-level self-join.
    """
    listings = checkpointed(
        current_listings.selectExpr(
            "city",
            "listing_id",
            "latitude",
            "longitude",
            "room_type",
            "host_id",
            "estimated_occupancy_l365d AS occupancy",
        )
    )
    scoped_listings = (
        listings.selectExpr(
            "*",
            "stack(3, 'all', '', 'room', room_type, 'host', string(host_id)) AS (kind, trait)",
        )
        .filter("trait IS NOT NULL")
        .withColumn("scope", F.xxhash64("city", "kind", "trait"))
    )
    # Each listing's own occupancy is subtracted from the nearby total. With a single sum, an extreme
    # outlier would cause catastrophic cancellation, so keep one sum per observed magnitude bucket.
    magnitude = F.floor(F.log2(F.abs("occupancy")) / _MAGNITUDE_BITS)
    buckets = listings.agg(F.collect_set(magnitude)).first()[0]
    contributions = {
        "listings": F.lit(1),
        "rated": F.isnotnull("occupancy").cast("int"),
    }
    competitor_nights = F.lit(0.0)
    for index, bucket in enumerate(buckets):
        count_col = f"rated_{index}"
        nights_col = f"nights_{index}"
        contributions[count_col] = magnitude.eqNullSafe(bucket).cast("int")
        contributions[nights_col] = F.when(
            magnitude == bucket, F.col("occupancy")
        ).otherwise(0.0)
        has_no_competitors = F.col(count_col) == contributions[count_col]
        competitor_nights += F.when(has_no_competitors, 0.0).otherwise(
            F.col(nights_col) - contributions[nights_col]
        )

    measures = list(contributions)
    locations = aggregate_by_location(
        scoped_listings, *(F.sum(contributions[name]).alias(name) for name in measures)
    )
    tree = LocationTree.build(
        locations, radius, leaf_spots, **{name: F.sum(name) for name in measures}
    )
    nearby_totals = (
        tree.within(locations, keep=LOCATION_KEY)
        .groupBy(*LOCATION_KEY)
        .agg(*(F.sum(f"found.{name}").alias(name) for name in measures))
    )

    def count_other_listings(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("listings") - 1).otherwise(0))

    avg_competitor_occupancy = F.try_divide(
        competitor_nights, F.col("rated") - contributions["rated"]
    )
    return (
        join_null_safe(scoped_listings, nearby_totals, LOCATION_KEY)
        .groupBy("city", "listing_id")
        .agg(
            count_other_listings("all").alias("nearby"),
            count_other_listings("room").alias("same_room_type"),
            count_other_listings("host").alias("same_host"),
            F.max(F.when(F.col("kind") == "all", avg_competitor_occupancy)).alias(
                "avg_nearby_occupancy"
            ),
        )
    )


def find_comparables(
    current_listings: DataFrame,
    count: int = 5,
    radius: float = 1000,
    leaf_spots: int = MAX_LEAF_LOCATIONS,
) -> DataFrame:
    """Find each listing's ``count`` nearest comparables within ``radius`` metres.

    Comparables have the same room type and a non-null revenue. Ties are broken by the smaller id,
    so only the first ``count + 1`` listings at a location are candidates, and co-located listings
    share one search.
    """
    max_candidates = count + 1
    listings = checkpointed(
        current_listings.filter("room_type IS NOT NULL").selectExpr(
            "xxhash64(city, room_type) AS scope",
            "latitude",
            "longitude",
            "city",
            "listing_id",
            "estimated_revenue_l365d AS revenue",
        )
    )
    has_revenue = F.col("revenue").isNotNull()
    candidate = F.when(
        has_revenue, F.struct("listing_id", "revenue", "latitude", "longitude")
    )
    locations = aggregate_by_location(
        top_n_per_group(
            listings, LOCATION_KEY, [has_revenue.desc(), "listing_id"], max_candidates
        ),
        F.max(has_revenue.cast("bigint")).alias("has_offers"),
        F.collect_list(candidate).alias("offers"),
    )
    tree = LocationTree.build(
        locations,
        radius,
        leaf_spots,
        has_offers=F.sum("has_offers"),
        offers=F.lit(None),
    )
    # Distances are rounded to centimetres for ranking, so a slightly more distant match can tie.
    matches = tree.nearest(count, eligible="has_offers", tolerance=0.02)
    distance_metres = sphere.haversine_distance(
        "latitude", "longitude", "offer.latitude", "offer.longitude"
    )
    candidates = matches.withColumn("offer", F.explode("found.offers")).selectExpr(
        *LOCATION_KEY,
        f"floor(100 * {distance_metres} + 0.5D) AS distance_cm",
        "offer.listing_id AS comparable_id",
        "offer.revenue AS comparable_revenue",
    )
    comparable_struct = F.struct("distance_cm", "comparable_id", "comparable_revenue")
    nearest = (
        top_n_per_group(
            candidates, LOCATION_KEY, ["distance_cm", "comparable_id"], max_candidates
        )
        .groupBy(*LOCATION_KEY)
        .agg(F.sort_array(F.collect_list(comparable_struct)).alias("nearest"))
    )
    comparables_sql = f"slice(filter(nearest, other -> other.comparable_id != listing_id), 1, {count})"
    return (
        join_null_safe(listings, nearest, LOCATION_KEY)
        .selectExpr(
            "city", "listing_id", f"posexplode({comparables_sql}) AS (place, other)"
        )
        .selectExpr(
            "city",
            "listing_id",
            "place + 1 AS nearness_rank",
            "other.comparable_id",
            "other.distance_cm",
            "other.comparable_revenue",
        )
    )
