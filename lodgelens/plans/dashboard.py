"""Extracts, drill-downs and histories that build on the facts and marts."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgelens.operators.joins import (
    top_n_per_group,
    join_null_safe,
    union_by_name,
    with_group_aggregates,
)
from lodgelens.plans.facts import with_year_month
from lodgelens.plans.marts import CITY_MEAN_EXPRS, SATURATION_RISK_EXPR
from lodgelens.schemas import NEIGHBOURHOOD_KEY, NEIGHBOURHOOD_MONTH_KEY

_MONTH_KEY = ("year", "month")

_AREA_LEVEL_KEYS = {"neighbourhood": NEIGHBOURHOOD_KEY, "city": ("city",), "all": ()}
_DISTINCT_COUNT_COLUMNS = {"listing_count": "listing_id", "host_count": "host_id"}
_AVG_COLUMNS = {
    "avg_occupancy": "estimated_occupancy_l365d",
    "avg_revenue": "estimated_revenue_l365d",
}
_DETAIL_KEY = (*NEIGHBOURHOOD_KEY, "room_type")
ROLLUP_INPUT_COLUMNS = (
    "snapshot_date",
    *_DETAIL_KEY,
    *_DISTINCT_COUNT_COLUMNS.values(),
    *_AVG_COLUMNS.values(),
)


def build_dashboard_extract(
    saturation: DataFrame, concentration: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Combine three marts into one wide row per neighbourhood using null-safe joins."""
    largest_first = [F.desc("listing_count"), F.asc_nulls_last("room_type")]
    main_room_types = top_n_per_group(
        room_types, NEIGHBOURHOOD_KEY, largest_first
    ).selectExpr(
        *NEIGHBOURHOOD_KEY,
        "room_type AS main_room_type",
        "avg_revenue AS main_room_revenue",
    )
    host_metrics = concentration.select(
        *NEIGHBOURHOOD_KEY, "host_count", "largest_host_share", "concentration_risk"
    )
    extract = saturation.drop("avg_estimated_occupancy")
    for mart in (host_metrics, main_room_types):
        extract = join_null_safe(extract, mart, NEIGHBOURHOOD_KEY, "left")
    return extract


def compute_saturation_history(neighborhood_month: DataFrame) -> DataFrame:
    """Compute the saturation flag as of each of a city's months, along with its previous value.

    Each fact row is forward-filled until the neighbourhood's next one, so all months are evaluated
    in one plan instead of running the mart once per month. Pass a materialised fact table.
    """
    period = F.struct(*_MONTH_KEY)
    calendars = neighborhood_month.groupBy("city").agg(
        F.collect_set(period).alias("calendar")
    )
    validity_intervals = neighborhood_month.select(
        *NEIGHBOURHOOD_KEY,
        "listing_count",
        "review_count",
        period.alias("since"),
        F.lead(period).over(_neighbourhood_history_window()).alias("superseded"),
    )
    forward_filled = validity_intervals.join(calendars, "city").selectExpr(
        *NEIGHBOURHOOD_KEY,
        "inline(filter(calendar, p -> p >= since AND (superseded IS NULL OR p < superseded)))",
        "listing_count",
        "review_count",
    )
    city_means = [F.expr(mean).alias(name) for name, mean in CITY_MEAN_EXPRS.items()]
    return with_group_aggregates(
        forward_filled, ["city", *_MONTH_KEY], *city_means
    ).select(
        *NEIGHBOURHOOD_MONTH_KEY,
        "listing_count",
        "review_count",
        F.expr(SATURATION_RISK_EXPR).alias("saturation_risk"),
        F.lag(F.expr(SATURATION_RISK_EXPR))
        .over(_neighbourhood_history_window())
        .alias("previous_risk"),
    )


def compute_tier_migration(market_health: DataFrame) -> DataFrame:
    """Count neighbourhood income tier transitions between consecutive periods."""
    from_tier_window = Window.partitionBy("city", "from_group")
    return (
        market_health.filter("neighbourhood_cleansed IS NOT NULL")
        .withColumn(
            "from_group", F.lag("income_group").over(_neighbourhood_history_window())
        )
        .filter("from_group IS NOT NULL")
        .groupBy("city", "from_group", F.col("income_group").alias("to_group"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("neighbourhood_cleansed").alias("neighbourhoods"),
        )
        .withColumn("share", F.col("moves") / F.sum("moves").over(from_tier_window))
    )


def market_rollup(silver: DataFrame) -> DataFrame:
    """Roll up monthly totals by neighbourhood, city and market, each with and without room type.

    Distinct counts are not additive, so they are computed separately for each level. They are kept
    out of the grouping sets, where a task would hold twelve entries per input row.
    ``ROLLUP_INPUT_COLUMNS`` are scanned four times, so pass a materialised DataFrame.
    """
    listings = with_year_month(silver)
    join_keys = [*_MONTH_KEY, "area_level", "all_room_types", *_DETAIL_KEY]
    id_counts = union_by_name(
        _count_distinct_ids(listings, level) for level in _AREA_LEVEL_KEYS
    )
    totals = join_null_safe(_aggregate_row_metrics(listings), id_counts, join_keys)
    return totals.select(
        *join_keys, "row_count", *_DISTINCT_COUNT_COLUMNS, *_AVG_COLUMNS
    )


def _aggregate_row_metrics(listings: DataFrame) -> DataFrame:
    """Compute row counts and means at every level. Aggregation state is per group, not per row."""
    grouping_sets = [
        [*_MONTH_KEY, *area_keys, *room_keys]
        for area_keys in _AREA_LEVEL_KEYS.values()
        for room_keys in (["room_type"], [])
    ]
    area_level = (
        F.when(F.grouping("city") == 1, "all")
        .when(F.grouping("neighbourhood_cleansed") == 1, "city")
        .otherwise("neighbourhood")
    )
    level_indicators = {
        "area_level": area_level,
        "all_room_types": F.grouping("room_type") == 1,
    }
    measures = {"row_count": F.count("*")} | {
        name: F.avg(column) for name, column in _AVG_COLUMNS.items()
    }
    return listings.groupingSets(grouping_sets, *_MONTH_KEY, *_DETAIL_KEY).agg(
        *(expr.alias(name) for name, expr in (level_indicators | measures).items())
    )


def _count_distinct_ids(listings: DataFrame, level: str) -> DataFrame:
    """Count distinct listings and hosts per group at one area level, with and without room type.

    Each id is shuffled once per month and area, along with its small set of room types. This spreads
    even the market level across all tasks, and the rows of a very large host are combined map-side.
    Null ids are kept but not counted, so a group with no ids still gets zero counts.
    """
    group_keys = [*_MONTH_KEY, *_AREA_LEVEL_KEYS[level]]
    room_type_expr = "struct(false AS all_room_types, room_type)"
    all_types_expr = "struct(true AS all_room_types, string(NULL) AS room_type)"
    count_exprs = (
        F.count(F.when(F.col("kind") == id_column, F.col("id"))).alias(name)
        for name, id_column in _DISTINCT_COUNT_COLUMNS.items()
    )
    # Spark uses sort-based aggregation here, which is fastest with a high-cardinality leading key.
    return (
        listings.unpivot(
            [*group_keys, "room_type"],
            list(_DISTINCT_COUNT_COLUMNS.values()),
            "kind",
            "id",
        )
        .groupBy("id", "kind", *group_keys)
        .agg(F.collect_set(F.expr(room_type_expr)).alias("rooms"))
        .selectExpr(
            "id", "kind", *group_keys, f"inline(array_append(rooms, {all_types_expr}))"
        )
        .groupBy(*group_keys, "all_room_types", "room_type")
        .agg(*count_exprs)
        .withColumn("area_level", F.lit(level))
    )


def _neighbourhood_history_window() -> WindowSpec:
    """Return a per-neighbourhood window by month. It stays small, with at most one row per month."""
    return Window.partitionBy(*NEIGHBOURHOOD_KEY).orderBy(*_MONTH_KEY)
