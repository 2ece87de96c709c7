"""Approximate metrics from fixed-size sketches, built per partition and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.sizing import broadcast_if_small
from lodgelens.plans.facts import with_year_month
from lodgelens.plans.marts import INCOME_GROUPS
from lodgelens.schemas import SNAPSHOT_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# With this many counters, the error in a host's count is well under 0.1 percent of the city's rows.
MAX_TRACKED_HOSTS = 8000


def build_snapshot_sketches(clean_listings: DataFrame) -> DataFrame:
    """Compute each snapshot's row count and HLL sketches of listing and host ids (a few kB each)."""
    return clean_listings.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("listing_id", HLL_LG_CONFIG_K).alias("listings"),
        F.hll_sketch_agg("host_id", HLL_LG_CONFIG_K).alias("hosts"),
    )


def estimate_market_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings and hosts per snapshot, city and market from the sketches alone."""
    level = (
        F.when(F.grouping("city") == 1, "all")
        .when(F.grouping("snapshot_date") == 1, "city")
        .otherwise("snapshot")
    )
    counts = sketches.rollup(*SNAPSHOT_KEY).agg(
        level.alias("count_level"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("approx_listings"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("approx_hosts"),
    )
    return counts.selectExpr("count_level", "* EXCEPT (count_level)")


def estimate_revenue_quantiles(clean_listings: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of revenue per city, month and room type."""
    percents = (25, 50, 75, 95)
    fractions = [percent / 100 for percent in percents]
    sketch = F.approx_percentile(
        "estimated_revenue_l365d", fractions, PERCENTILE_ACCURACY
    )
    quantiles = [sketch[i].alias(f"p{percent}") for i, percent in enumerate(percents)]
    # Aggregates already ignore nulls; filtering first would parse every revenue value twice.
    return (
        with_year_month(clean_listings)
        .groupBy("city", "year", "month", "room_type")
        .agg(F.count("estimated_revenue_l365d").alias("value_count"), *quantiles)
        .filter("value_count > 0")
    )


def with_listing_income_tiers(silver: DataFrame) -> DataFrame:
    """Add ``income_group`` from approximate per-city tertiles, dropping rows with a null income.

    Only the sketches are sorted or shuffled. The input is scanned twice, so materialise it first.
    """
    income = F.col("median_income")
    listings_with_income = silver.filter(income.isNotNull())
    tertiles = F.approx_percentile(income, [1 / 3, 2 / 3], PERCENTILE_ACCURACY)
    cut_points = listings_with_income.groupBy("city").agg(
        tertiles[0].alias("low_cut"), tertiles[1].alias("high_cut")
    )
    low, mid, high = INCOME_GROUPS
    tier = (
        F.when(income <= F.col("low_cut"), low)
        .when(income <= F.col("high_cut"), mid)
        .otherwise(high)
    )
    return listings_with_income.join(broadcast_if_small(cut_points), "city").withColumn(
        "income_group", tier
    )


def compute_tier_sizes(tiered_listings: DataFrame) -> DataFrame:
    """Return per-city cut points and exact tier row counts from ``with_listing_income_tiers``."""
    income_group = F.col("income_group")
    return tiered_listings.groupBy("city").agg(
        F.count("*").alias("row_count"),
        F.min("low_cut").alias("low_cut"),
        F.min("high_cut").alias("high_cut"),
        *(
            F.count_if(income_group == tier).alias(f"{tier.lower()}_rows")
            for tier in INCOME_GROUPS
        ),
    )


def find_dominant_hosts(
    clean_listings: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all hosts with at least ``min_share`` of a city's rows, and none with under half that."""
    # At most 2 / min_share hosts can each hold half of that share.
    top_hosts = F.expr(
        f"approx_top_k(host_id, {int(2 / min_share) + 1}, {MAX_TRACKED_HOSTS})"
    )
    return (
        clean_listings.filter("host_id IS NOT NULL")
        .groupBy("city")
        .agg(F.count("*").alias("city_rows"), top_hosts.alias("frequent"))
        .select(
            "city", "city_rows", F.inline("frequent").alias("host_id", "approx_rows")
        )
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("city_rows"))
        .select("city", "host_id", "city_rows", "approx_rows")
    )
