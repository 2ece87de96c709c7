"""Mart views and the dashboard tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.jobs import publish
from lodgelens.jobs.concurrency import run_concurrently
from lodgelens.plans import dashboard
from lodgelens.plans.marts import get_mart_dependencies, build_mart
from lodgelens.queries.inputs import QueryInputs
from lodgelens.schemas import FACT_SCHEMAS
from lodgelens.storage.parquet import overwrite_and_read
from lodgelens.storage.scratch import checkpointed, resolve_output_folder
from lodgelens.storage.warehouse import Warehouse


def vw_market_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return neighbourhood-month metrics with a low, mid or high income tier within the city.

    Tiers split all of a city's rows into three equal-sized buckets, with null incomes sorted last.
    """
    return _publish_mart_view(
        QueryInputs(spark, data_dir), "vw_market_health", output_dir
    )


def vw_price_supply_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return supply, revenue and listing growth by neighbourhood, room type and month.

    The median is exact. Growth is relative to the previous month with data, regardless of any gap.
    """
    return _publish_mart_view(
        QueryInputs(spark, data_dir), "vw_price_supply_trends", output_dir
    )


def vw_roomtype_by_income(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return room type performance per neighbourhood, with its latest income and tier.

    One row per city, neighbourhood and room type across all months, to show which room types
    perform best in each area.
    """
    return _publish_mart_view(
        QueryInputs(spark, data_dir), "vw_roomtype_by_income", output_dir
    )


def vw_income_tier_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare listings, reviews and occupancy across income tiers, per city and month.

    Uses the tiers from ``vw_market_health``, so a city's three tiers sum to its monthly totals.
    """
    return _publish_mart_view(
        QueryInputs(spark, data_dir), "vw_income_tier_comparison", output_dir
    )


def vw_host_concentration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the largest host's share and a concentration risk flag per neighbourhood.

    Portfolio sizes are market-wide, so a share can exceed 1. See ``host_local_concentration`` for
    shares based only on local listings.
    """
    return _publish_mart_view(
        QueryInputs(spark, data_dir), "vw_host_concentration", output_dir
    )


def vw_saturation_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag neighbourhoods whose latest supply is above, and demand below, the city average.

    One row per neighbourhood for its own latest month: 'High Risk' if both conditions hold,
    'Medium Risk' for high supply only.
    """
    return _publish_mart_view(
        QueryInputs(spark, data_dir), "vw_saturation_risk", output_dir
    )


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide row per neighbourhood with saturation, concentration and the main room type.

    Overwrites the previous extract. Denormalised so the dashboard need not join three marts.
    """
    facts = QueryInputs(spark, data_dir).facts(*FACT_SCHEMAS)
    reused_facts = ("fact_neighborhood_month", "fact_host_summary")
    facts.update(
        zip(
            reused_facts,
            run_concurrently(spark, checkpointed, map(facts.get, reused_facts)),
        )
    )
    mart_names = (
        "vw_saturation_risk",
        "vw_host_concentration",
        "vw_roomtype_by_income",
    )
    extract_df = dashboard.build_dashboard_extract(
        *(build_mart(name, facts) for name in mart_names)
    )
    return overwrite_and_read(
        extract_df, resolve_output_folder(spark, output_dir) / "dashboard_extract"
    )


def saturation_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time saturation flag for each month.

    One row per neighbourhood and month, including the previous flag to show when an area became
    oversupplied.
    """
    fact_df = checkpointed(QueryInputs(spark, data_dir).fact("fact_neighborhood_month"))
    return dashboard.compute_saturation_history(fact_df)


def income_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count neighbourhood income tier transitions between consecutive periods.

    One row per city and tier pair. Frequent transitions mean the tiers are too unstable to compare
    over time.
    """
    fact_df = checkpointed(QueryInputs(spark, data_dir).fact("fact_neighborhood_month"))
    return dashboard.compute_tier_migration(
        build_mart("vw_market_health", {"fact_neighborhood_month": fact_df})
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly totals by neighbourhood, city and market, with and without room type.

    ``area_level`` and ``all_room_types`` distinguish subtotals from groups with a null key.
    Distinct counts are exact at every level.
    """
    silver_df = QueryInputs(spark, data_dir).silver()
    return dashboard.market_rollup(
        checkpointed(silver_df.select(*dashboard.ROLLUP_INPUT_COLUMNS))
    )


def _publish_mart_view(
    inputs: QueryInputs, name: str, output_dir: str | None
) -> DataFrame:
    """Publish the mart's upstream fact tables, then create or replace its view and read it."""
    warehouse = Warehouse.open(
        resolve_output_folder(inputs.spark, output_dir) / "warehouse"
    )
    facts = inputs.facts(*get_mart_dependencies(name))
    run_concurrently(
        inputs.spark, lambda item: publish.publish_fact(warehouse, *item), facts.items()
    )
    publish.create_marts(warehouse, [name])
    return warehouse.read(name)
