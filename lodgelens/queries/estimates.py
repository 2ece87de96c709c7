"""Approximate queries for metrics that are too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans import estimates
from lodgelens.queries.inputs import QueryInputs
from lodgelens.storage.parquet import overwrite_and_read
from lodgelens.storage.scratch import ScratchSpace, resolve_output_folder


def approx_market_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per snapshot and estimate distinct listings and hosts at each rollup level.

    Returns one row per snapshot, one per city and one for the whole market. The stored sketches can
    be merged again without rereading the records.
    """
    sketches = estimates.build_snapshot_sketches(QueryInputs(spark, data_dir).clean())
    return estimates.estimate_market_counts(
        overwrite_and_read(
            sketches, resolve_output_folder(spark, output_dir) / "sketches"
        )
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quantiles per city, month and room type.

    Each quantile is an actual value from its group, with a rank error of at most 0.05 percent.
    """
    return estimates.estimate_revenue_quantiles(QueryInputs(spark, data_dir).clean())


def approx_income_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full listing rows with an income tier, and report tier sizes per city.

    Uses two approximate cut points per city instead of ranking its rows, so equal incomes always
    share a tier.
    """
    output_folder = resolve_output_folder(spark, output_dir) / "listing_tiers"
    with ScratchSpace(spark) as scratch:
        silver = scratch.write(QueryInputs(spark, data_dir).silver())
        return estimates.compute_tier_sizes(
            overwrite_and_read(
                estimates.with_listing_income_tiers(silver), output_folder
            )
        )


def approx_dominant_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts that account for at least one percent of a city's listing records.

    Returns one row per city and dominant host. Uses a fixed-size sketch instead of a count for
    every host.
    """
    return estimates.find_dominant_hosts(QueryInputs(spark, data_dir).clean())
