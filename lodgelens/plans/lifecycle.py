"""Listing lifecycle metrics: churn, cohort retention and review velocity.

The inputs are observations (see ``listings.deduplicate_listings``). A listing has at most one per
snapshot, so per-listing windows and arrays are bounded by the snapshot count, not by data volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgelens.operators.profiling import count_by_key
from lodgelens.schemas import NEIGHBOURHOOD_KEY, SNAPSHOT_KEY


def listing_history_window() -> WindowSpec:
    """Return a window partitioned by listing and city, ordered by ascending snapshot date."""
    return Window.partitionBy("listing_id", "city").orderBy("snapshot_date")


def with_previous_snapshot_date(totals: DataFrame) -> DataFrame:
    """Add the city's previous snapshot date. Use only on aggregates with few rows per snapshot."""
    city_window = Window.partitionBy("city").orderBy(F.unix_date("snapshot_date"))
    preceding_window = city_window.rangeBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(
        "previous_date", F.max("snapshot_date").over(preceding_window)
    )


def compute_churn(observations: DataFrame) -> DataFrame:
    """Count retained, new, returning and churned listings for each snapshot."""
    with_last_seen = observations.withColumn(
        "last_seen", F.lag("snapshot_date").over(listing_history_window())
    )
    counts_by_last_seen = count_by_key(
        with_last_seen, [*SNAPSHOT_KEY, "last_seen"], "listings"
    )

    def count_listings_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("listings")).otherwise(0))

    # Partitioning by city is safe here: each has at most one row per pair of snapshot dates.
    city_window = Window.partitionBy("city").orderBy("snapshot_date")
    return (
        with_previous_snapshot_date(counts_by_last_seen)
        .groupBy(*SNAPSHOT_KEY, "previous_date")
        .agg(
            F.sum("listings").alias("listing_count"),
            count_listings_where("last_seen = previous_date").alias("kept"),
            count_listings_where("last_seen IS NULL").alias("new_listings"),
            count_listings_where("last_seen < previous_date").alias("returned"),
        )
        .withColumn(
            "departed", F.lag("listing_count", 1, 0).over(city_window) - F.col("kept")
        )
    )


def compute_cohort_retention(observations: DataFrame) -> DataFrame:
    """Compute retention per snapshot for cohorts defined by city, first-seen date and room type."""
    cohort_key = ["city", "cohort_date", "room_type"]
    history_window = listing_history_window()
    members = observations.select(
        *SNAPSHOT_KEY,
        F.first("snapshot_date").over(history_window).alias("cohort_date"),
        F.first("room_type").over(history_window).alias("room_type"),
    )
    active_counts = count_by_key(members, [*cohort_key, "snapshot_date"], "active")

    # At this point each city has at most one row per room type and pair of snapshot dates.
    snapshot_dates = F.collect_set("snapshot_date").over(Window.partitionBy("city"))
    active_by_date = F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", "active"))
    )
    return (
        active_counts.withColumn("calendar", snapshot_dates)
        .groupBy(*cohort_key)
        .agg(
            F.any_value("calendar").alias("calendar"), active_by_date.alias("active_at")
        )
        .withColumn("snapshot_date", F.explode("calendar"))
        .filter("snapshot_date >= cohort_date")
        .selectExpr(
            *cohort_key,
            "snapshot_date",
            "active_at[cohort_date] AS cohort_size",
            "coalesce(active_at[snapshot_date], 0) AS active",
            "active / cohort_size AS retention",
        )
    )


def compute_review_velocity(observations: DataFrame) -> DataFrame:
    """Aggregate new reviews since each listing's previous observation by neighbourhood and snapshot."""
    history_window = listing_history_window()
    review_deltas = observations.filter("number_of_reviews IS NOT NULL").select(
        *NEIGHBOURHOOD_KEY,
        "snapshot_date",
        F.try_subtract(
            "number_of_reviews", F.lag("number_of_reviews").over(history_window)
        ).alias("gain"),
        F.datediff("snapshot_date", F.lag("snapshot_date").over(history_window)).alias(
            "days"
        ),
    )
    return (
        review_deltas.filter("days IS NOT NULL")
        .groupBy(*NEIGHBOURHOOD_KEY, "snapshot_date")
        .agg(
            F.count("*").alias("listing_count"),
            F.try_sum(F.greatest("gain", F.lit(0))).alias("new_reviews"),
            F.count_if(F.col("gain") < 0).alias("decreases"),
            F.sum("days").alias("listing_days"),
        )
        .withColumn(
            "reviews_per_30_days", 30.0 * F.col("new_reviews") / F.col("listing_days")
        )
    )
