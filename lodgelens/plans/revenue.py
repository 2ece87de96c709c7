"""Revenue per listing: like-for-like growth, outliers and top earners."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import top_n_per_group, join_null_safe
from lodgelens.operators.ranking import LARGE_GROUP_ROWS, quantile_inputs_sql
from lodgelens.operators.sizing import broadcast_if_small
from lodgelens.plans.facts import with_year_month
from lodgelens.schemas import NEIGHBOURHOOD_KEY, NEIGHBOURHOOD_MONTH_KEY, SNAPSHOT_KEY
from lodgelens.storage.scratch import checkpointed

_REVENUE_COLUMN = "estimated_revenue_l365d"


def compute_same_listing_growth(observations: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth for listings that report revenue in both years."""
    yoy_window = Window.partitionBy("listing_id", "city", "month").orderBy(
        "snapshot_date"
    )
    latest_per_month = (
        with_year_month(observations)
        .withColumn("next_year", F.lead("year").over(yoy_window))
        .filter("NOT next_year <=> year")
    )
    yoy_pairs = latest_per_month.select(
        *NEIGHBOURHOOD_MONTH_KEY,
        F.col(_REVENUE_COLUMN).alias("later"),
        F.lag(_REVENUE_COLUMN).over(yoy_window).alias("prior"),
        F.lag("year").over(yoy_window).alias("prior_year"),
    ).filter("prior_year = year - 1 AND later IS NOT NULL AND prior IS NOT NULL")
    revenue = F.sum("later")
    prior_revenue = F.sum("prior")
    return yoy_pairs.groupBy(*NEIGHBOURHOOD_MONTH_KEY).agg(
        F.count("*").alias("listing_count"),
        revenue.alias("revenue"),
        prior_revenue.alias("prior_revenue"),
        F.try_divide(revenue - prior_revenue, prior_revenue).alias("growth_rate"),
        F.count_if(F.col("later") > F.col("prior")).alias("listings_up"),
    )


def find_outliers(
    observations: DataFrame,
    iqr_multiplier: float = 3,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Find listings whose revenue exceeds ``Q3 + iqr_multiplier * IQR`` for their peer group.

    Peer groups are keyed by city, snapshot and room type. The quartiles are exact, even when one
    group holds a large share of all rows.
    """
    peer_key = [*SNAPSHOT_KEY, "room_type"]
    earners = observations.select(
        *SNAPSHOT_KEY, "listing_id", "room_type", _REVENUE_COLUMN
    )
    earners = checkpointed(earners.filter(F.col(_REVENUE_COLUMN) > 0))
    quartiles = {"q1": 0.25, "q3": 0.75}
    quantile_inputs = earners.sparkSession.sql(
        quantile_inputs_sql(
            "{earners}", peer_key, _REVENUE_COLUMN, quartiles, large_group_rows
        ),
        earners=earners,
    )
    quartile_aggs = [
        F.percentile(name, fraction).alias(name) for name, fraction in quartiles.items()
    ]
    fences = (
        quantile_inputs.groupBy(*peer_key)
        .agg(F.count("*").alias("peer_count"), *quartile_aggs)
        .withColumn(
            "upper_fence", F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
        )
    )
    with_fences = join_null_safe(earners, broadcast_if_small(fences), peer_key)
    return with_fences.filter(F.col(_REVENUE_COLUMN) > F.col("upper_fence"))


def get_top_earners(current_listings: DataFrame, n: int = 5) -> DataFrame:
    """Return each neighbourhood's top ``n`` listings by revenue, with their share of its total.

    Spark keeps only each task's top rows before the ranking shuffle and aggregates the totals
    map-side, so no single task has to process all rows of a very large neighbourhood.
    """
    output_columns = ["listing_id", "host_id", "room_type", _REVENUE_COLUMN]
    earners = checkpointed(
        current_listings.filter(F.col(_REVENUE_COLUMN) > 0).select(
            *NEIGHBOURHOOD_KEY, *output_columns
        )
    )
    top_earners = top_n_per_group(
        earners, NEIGHBOURHOOD_KEY, [F.desc(_REVENUE_COLUMN), "listing_id"], n
    )
    totals = earners.groupBy(*NEIGHBOURHOOD_KEY).agg(
        F.sum(_REVENUE_COLUMN).alias("total")
    )
    return join_null_safe(top_earners, totals, NEIGHBOURHOOD_KEY).selectExpr(
        *NEIGHBOURHOOD_KEY,
        "place AS revenue_rank",
        *output_columns,
        f"{_REVENUE_COLUMN} / total AS revenue_share",
    )
