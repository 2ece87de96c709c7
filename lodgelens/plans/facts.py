"""Builders for the three gold fact tables, derived from the silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import join_null_safe, union_by_name
from lodgelens.schemas import (
    FACT_SCHEMAS,
    NEIGHBOURHOOD_KEY,
    NEIGHBOURHOOD_MONTH_KEY,
    SILVER_SCHEMA,
)

_NEIGHBOURHOOD_LISTING_KEY = (*NEIGHBOURHOOD_KEY, "listing_id")
_ACTIVITY_COLUMNS = (
    "snapshot_date",
    "number_of_reviews",
    "reviews_per_month",
    "availability_365",
    "estimated_occupancy_l365d",
)

# Silver columns required by each fact table.
FACT_INPUT_COLUMNS = {
    "fact_neighborhood_month": (
        *_NEIGHBOURHOOD_LISTING_KEY,
        *_ACTIVITY_COLUMNS,
        "median_income",
    ),
    "fact_host_summary": (*_NEIGHBOURHOOD_LISTING_KEY, "host_id"),
    "fact_listing_summary": (
        *_NEIGHBOURHOOD_LISTING_KEY,
        *_ACTIVITY_COLUMNS,
        "room_type",
        "accommodates",
        "estimated_revenue_l365d",
    ),
}

HOST_ROWS_KEY = FACT_INPUT_COLUMNS["fact_host_summary"]
HOST_ROWS_SCHEMA = {
    **{name: SILVER_SCHEMA[name] for name in HOST_ROWS_KEY},
    "rows": "array<struct<snapshot_date:date,count:bigint>>",
}

# Maps each average in the neighbourhood fact table to its silver source column.
_AVG_COLUMNS = {
    "avg_reviews_per_month": "reviews_per_month",
    "avg_availability_365": "availability_365",
    "avg_estimated_occupancy": "estimated_occupancy_l365d",
    "median_income": "median_income",
}


def with_year_month(rows: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from ``snapshot_date``."""
    return rows.selectExpr(
        "*", "year(snapshot_date) AS year", "month(snapshot_date) AS month"
    )


def build_row_aggregations() -> list[Column]:
    """Return the neighbourhood fact aggregations computed over all rows, including duplicates.

    If the review total overflows, it becomes null instead of failing the job.
    """
    avg_exprs = [F.avg(column).alias(name) for name, column in _AVG_COLUMNS.items()]
    return [F.try_sum("number_of_reviews").alias("review_count"), *avg_exprs]


def neighborhood_month(silver: DataFrame) -> DataFrame:
    """Aggregate supply, demand and income by neighbourhood and month.

    ``median_income`` is the tract median income averaged over listings.
    """
    grouped = with_year_month(silver).groupBy(*NEIGHBOURHOOD_MONTH_KEY)
    return grouped.agg(
        F.count_distinct("listing_id").alias("listing_count"), *build_row_aggregations()
    )


def listing_summary(silver: DataFrame) -> DataFrame:
    """Select the listing fact columns from every silver row."""
    return with_year_month(silver).selectExpr(*FACT_SCHEMAS["fact_listing_summary"])


def host_summary(silver: DataFrame) -> DataFrame:
    """Aggregate host counts and host sizes by neighbourhood across all snapshots.

    Host size is the host's market-wide listing count. Sizes are joined to one row per host and
    neighbourhood, weighted by source row count, so even very large hosts do not skew the join.
    Four columns of ``silver`` are scanned three times, so pass a materialized DataFrame.
    """
    return _aggregate_host_summary(silver, rows=F.lit(1))


def host_rows(silver: DataFrame) -> DataFrame:
    """Collect per-snapshot row counts into ``rows`` for each neighbourhood, listing and host."""
    counts = silver.groupBy(*HOST_ROWS_KEY, "snapshot_date").count()
    counts_by_date = F.sort_array(F.collect_list(F.struct("snapshot_date", "count")))
    return counts.groupBy(*HOST_ROWS_KEY).agg(counts_by_date.alias("rows"))


def summarise_hosts(counted: DataFrame) -> DataFrame:
    """Compute the same result as ``host_summary`` from the output of ``host_rows``."""
    total_rows = F.expr("aggregate(rows.count, 0L, (total, own) -> total + own)")
    return _aggregate_host_summary(counted, rows=total_rows)


def _aggregate_host_summary(silver: DataFrame, rows: Column) -> DataFrame:
    rows_with_host = silver.filter("host_id IS NOT NULL")
    host_sizes = rows_with_host.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("host_size")
    )
    host_weights = rows_with_host.groupBy(*NEIGHBOURHOOD_KEY, "host_id").agg(
        F.sum(rows).alias("weight")
    )
    listings = silver.select(*NEIGHBOURHOOD_KEY, "listing_id").distinct()
    weighted_size = F.col("weight").cast("double") * F.col("host_size")
    return (
        union_by_name([join_null_safe(host_weights, host_sizes, ["host_id"]), listings])
        .groupBy(*NEIGHBOURHOOD_KEY)
        .agg(
            F.count("host_id").alias("host_count"),
            F.count("listing_id").alias("total_listings"),
            (F.sum(weighted_size) / F.sum("weight")).alias("avg_listings_per_host"),
            F.max("host_size").alias("largest_host_size"),
        )
    )


FACT_BUILDERS = {
    "fact_neighborhood_month": neighborhood_month,
    "fact_host_summary": host_summary,
    "fact_listing_summary": listing_summary,
}
