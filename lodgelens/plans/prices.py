"""Nightly price trends, adjusted for changes in the listing mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_price
from lodgelens.plans.lifecycle import with_previous_snapshot_date
from lodgelens.plans.listings import deduplicate_listings
from lodgelens.schemas import SNAPSHOT_KEY


def price_index(clean_listings: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per city and room type (first snapshot = 100).

    An average price also moves when cheap listings are removed or expensive ones are added.
    ``price_change`` therefore uses only ``matched_listings``: those that also had a price and the
    same room type in the city's previous priced snapshot. If there are none, it is null and the
    index is unchanged. ``typical_price`` is the geometric mean of all prices, for comparison.
    """
    priced = clean_listings.withColumn("nightly", F.expr(parse_price("price")))
    observations = deduplicate_listings(
        priced, ("last_scraped", "nightly", "room_type")
    )
    listing_window = Window.partitionBy("listing_id", "city", "room_type").orderBy(
        "snapshot_date"
    )
    log_price = F.log("nightly")
    cohorts = (
        observations.filter("nightly > 0")
        .withColumns(
            {
                "last_priced": F.lag("snapshot_date").over(listing_window),
                "step": log_price - F.lag(log_price).over(listing_window),
            }
        )
        .groupBy(*SNAPSHOT_KEY, "room_type", "last_priced")
        .agg(
            F.count("*").alias("listings"),
            F.sum(log_price).alias("level"),
            F.sum("step").alias("step"),
        )
    )

    # From here on a city has at most one row per room type and pair of snapshot dates.
    is_matched = F.col("last_priced") == F.col("previous_date")
    matched_listings = F.sum(F.when(is_matched, F.col("listings")).otherwise(0))
    matched_log_change = F.sum(F.when(is_matched, F.col("step")))
    index_window = Window.partitionBy("city", "room_type").orderBy("snapshot_date")
    return (
        with_previous_snapshot_date(cohorts)
        .groupBy("city", "room_type", "snapshot_date")
        .agg(
            F.sum("listings").alias("priced_listings"),
            F.exp(F.sum("level") / F.sum("listings")).alias("typical_price"),
            matched_listings.alias("matched_listings"),
            F.try_divide(matched_log_change, matched_listings).alias("step"),
        )
        .withColumn("price_change", F.expm1("step"))
        .withColumn(
            "price_index", 100 * F.exp(F.sum(F.zeroifnull("step")).over(index_window))
        )
        .drop("step")
    )
