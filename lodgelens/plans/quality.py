"""Data quality checks on the gold fact tables, and raw-to-silver reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators import profiling
from lodgelens.operators.joins import union_by_name
from lodgelens.plans.listings import HAS_VALID_COORDINATES
from lodgelens.schemas import NEIGHBOURHOOD_KEY, NEIGHBOURHOOD_MONTH_KEY, SNAPSHOT_KEY

FACT_KEYS = {
    "fact_neighborhood_month": NEIGHBOURHOOD_MONTH_KEY,
    "fact_host_summary": NEIGHBOURHOOD_KEY,
    "fact_listing_summary": ("city", "listing_id", "year", "month"),
}


def compute_listing_null_percent(listing_summary: DataFrame) -> DataFrame:
    """Compute the percentage of nulls per city in ten columns of the listing fact table."""
    columns_by_label = {
        "accommodates": "accommodates",
        "availability_365": "availability_365",
        "estimated_occupancy": "estimated_occupancy_l365d",
        "estimated_revenue": "estimated_revenue_l365d",
        "listing_id": "listing_id",
        "month": "month",
        "neighbourhood": "neighbourhood_cleansed",
        "number_of_reviews": "number_of_reviews",
        "reviews_per_month": "reviews_per_month",
        "room_type": "room_type",
    }
    return profiling.null_profile(
        listing_summary, columns_by_label, by=["city"], percent=True
    )


def compute_neighborhood_null_share(neighborhood_month: DataFrame) -> DataFrame:
    """Compute the fraction of nulls in nine columns of the neighbourhood fact table."""
    columns_by_label = {
        "city": "city",
        "neighborhood": "neighbourhood_cleansed",
        "month": "month",
        "listing_count": "listing_count",
        "review_count": "review_count",
        "availability": "avg_availability_365",
        "occupancy": "avg_estimated_occupancy",
        "reviews_per_month": "avg_reviews_per_month",
        "income": "median_income",
    }
    return profiling.null_profile(neighborhood_month, columns_by_label)


def compute_host_null_share(host_summary: DataFrame) -> DataFrame:
    """Compute the fraction of nulls in each column of the host fact table."""
    columns_by_label = {
        "city": "city",
        "neighborhood": "neighbourhood_cleansed",
        "host_count": "host_count",
        "total_listings": "total_listings",
        "avg_listings": "avg_listings_per_host",
        "largest_host": "largest_host_size",
    }
    return profiling.null_profile(host_summary, columns_by_label)


def count_listing_rows_per_month(listing_summary: DataFrame) -> DataFrame:
    """Count rows per month in chronological order, to reveal missing or duplicate loads."""
    return profiling.count_by_key(listing_summary, ["year", "month"]).orderBy(
        "year", "month"
    )


def check_listing_month_uniqueness(listing_summary: DataFrame) -> DataFrame:
    """Count total rows and distinct listing-months, with and without the year, in one shuffle."""
    listing_months = listing_summary.groupBy("listing_id", "month").agg(
        F.count("*").alias("copies"), F.size(F.collect_set("year")).alias("years")
    )
    listing_year_count = F.when(F.col("listing_id").isNotNull(), F.col("years"))
    return listing_months.agg(
        F.sum("copies").alias("total_rows"),
        F.count("listing_id").alias("unique_rows"),
        F.sum(listing_year_count).alias("unique_rows_with_year"),
    ).fillna(0)


def duplicate_keys(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Find the duplicate keys in each of the three fact tables."""
    duplicates = union_by_name(
        profiling.find_duplicate_keys(facts[name], key).selectExpr(
            f"'{name}' AS fact_name", "*"
        )
        for name, key in FACT_KEYS.items()
    )
    return duplicates.select(
        "fact_name", *NEIGHBOURHOOD_KEY, "listing_id", "year", "month", "row_count"
    )


def rows_per_city(neighborhood_month: DataFrame, host_summary: DataFrame) -> DataFrame:
    """Count neighbourhood-months and neighbourhoods per city, using 0 if a table lacks the city."""
    month_counts = profiling.count_by_key(neighborhood_month, ["city"])
    neighbourhood_counts = profiling.count_by_key(
        host_summary, ["city"], "neighborhoods"
    )
    return month_counts.join(neighbourhood_counts, "city", "full").fillna(0)


def compute_value_ranges(
    neighborhood_month: DataFrame, host_summary: DataFrame
) -> DataFrame:
    """Return one row with the minimum and maximum of the occupancy and host metrics."""
    columns_by_label = {
        "occupancy": "avg_estimated_occupancy",
        "host_count": "host_count",
        "total_listings": "total_listings",
        "listings_per_host": "avg_listings_per_host",
    }
    return profiling.value_ranges(
        union_by_name([neighborhood_month, host_summary]), columns_by_label
    )


def recheck_listings_per_host(host_summary: DataFrame) -> DataFrame:
    """Compare the stored mean of market-wide host sizes with neighbourhood listings per host."""
    return host_summary.selectExpr(
        *NEIGHBOURHOOD_KEY,
        "avg_listings_per_host",
        "try_divide(total_listings, host_count) AS calculated",
    )


def reconcile_layers(raw: DataFrame, silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Reconcile raw and silver row counts per snapshot.

    Reports dropped rows, extra rows from join fan-out, and silver rows missing a tract or income.
    """
    raw_counts = raw.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.expr(HAS_VALID_COORDINATES)).alias("usable_rows"),
    )
    silver_counts = silver.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("silver_rows"),
        F.count_if(F.isnull("tract_geoid")).alias("without_tract"),
        F.count_if(F.isnotnull("tract_geoid") & F.isnull("median_income")).alias(
            "without_income"
        ),
    )
    expected_rows_sql = "if(covered, usable_rows, 0)"
    return (
        raw_counts.join(cities.selectExpr("city", "true AS covered"), "city", "left")
        .join(silver_counts, list(SNAPSHOT_KEY), "left")
        .fillna(0)
        .selectExpr(
            *SNAPSHOT_KEY,
            "raw_rows",
            f"raw_rows - {expected_rows_sql} AS dropped_rows",
            f"silver_rows - {expected_rows_sql} AS extra_rows",
            "silver_rows",
            "without_tract",
            "without_income",
        )
    )
