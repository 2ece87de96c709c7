"""How far the current supply complies with short-stay permit rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import (
    normalize_text,
    parse_number,
    parse_permit_number,
)
from lodgelens.operators.joins import union_by_name, with_group_aggregates
from lodgelens.plans.listings import OBSERVATION_COLUMNS, current_listings
from lodgelens.schemas import NEIGHBOURHOOD_KEY
from lodgelens.storage.scratch import checkpointed

# Cities commonly ask for a permit only for stays shorter than this.
LONG_STAY_NIGHTS = 30

PERMIT_STATUSES = ("own_permit", "shared_permit", "exempt", "pending", "unlicensed")


def compute_permit_compliance(
    clean: DataFrame, long_stay_nights: int = LONG_STAY_NIGHTS
) -> DataFrame:
    """Per neighbourhood, the current short-stay listings by their permit's status.

    A permit is shared if several hosts of the city quote it, which often means that it was copied.
    A listing without a readable minimum stay counts as short-stay.
    """
    current = current_listings(
        clean, (*OBSERVATION_COLUMNS, "license", "minimum_nights")
    )
    listings = checkpointed(
        current.selectExpr(
            *NEIGHBOURHOOD_KEY,
            "host_id",
            "estimated_revenue_l365d AS revenue",
            f"{parse_permit_number('license')} AS permit",
            f"{normalize_text('license')} AS claim",
            f"coalesce({parse_number('minimum_nights', 'int')}, 0) < {long_stay_nights} AS short",
        )
    )
    several_hosts = (F.min("host_id") < F.max("host_id")).alias("shared")
    holders = with_group_aggregates(
        listings.filter("permit IS NOT NULL"), ["permit", "city"], several_hosts
    )
    status = F.expr("""CASE WHEN NOT short THEN NULL
                WHEN shared THEN 'shared_permit'
                WHEN permit IS NOT NULL THEN 'own_permit'
                WHEN claim IN ('exempt', 'pending') THEN claim
                ELSE 'unlicensed' END""")
    unlicensed = status == "unlicensed"
    return (
        union_by_name([holders, listings.filter("permit IS NULL")])
        .groupBy(*NEIGHBOURHOOD_KEY)
        .agg(
            F.count("*").alias("listing_count"),
            F.count_if("short").alias("short_stay_listings"),
            *(F.count_if(status == name).alias(name) for name in PERMIT_STATUSES),
            F.avg(unlicensed.cast("int")).alias("unlicensed_share"),
            F.sum(F.when(unlicensed, F.col("revenue"))).alias("unlicensed_revenue"),
        )
    )
