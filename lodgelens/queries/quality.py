"""Data quality checks on the fact tables and their upstream layers."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.jobs.lake import log_preview
from lodgelens.plans import drift, quality
from lodgelens.queries.inputs import QueryInputs
from lodgelens.schemas import FACT_SCHEMAS
from lodgelens.storage.scratch import checkpointed


def dq_listing_null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null percentage for ten columns of the listing fact table.

    One row per city, rounded to two decimals. Unparseable values count as null.
    """
    return quality.compute_listing_null_percent(
        QueryInputs(spark, data_dir).fact("fact_listing_summary")
    )


def dq_listing_rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing fact rows per month to detect missing or duplicate loads.

    One row per year and month across all cities, in chronological order.
    """
    return quality.count_listing_rows_per_month(
        QueryInputs(spark, data_dir).fact("fact_listing_summary")
    )


def dq_listing_month_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the listing fact table's row count with its distinct listing-month count.

    Returns a single row. Any difference comes from duplicate records or multiple snapshots in a
    month.
    """
    return quality.check_listing_month_uniqueness(
        QueryInputs(spark, data_dir).fact("fact_listing_summary")
    )


def dq_neighborhood_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null fraction for nine columns of the neighbourhood-month fact table.

    Returns a single row. Fractions range from 0 to 1 and are null if the table is empty.
    """
    return quality.compute_neighborhood_null_share(
        QueryInputs(spark, data_dir).fact("fact_neighborhood_month")
    )


def dq_host_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null fraction for the six columns of the host fact table.

    Returns a single row. Fractions range from 0 to 1 and are null if the table is empty.
    """
    return quality.compute_host_null_share(
        QueryInputs(spark, data_dir).fact("fact_host_summary")
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each of the three fact tables.

    Duplicates in the listing fact table come from the source data. In the other two tables they
    indicate a bad load.
    """
    return quality.duplicate_keys(QueryInputs(spark, data_dir).facts(*FACT_SCHEMAS))


def dq_rows_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count neighbourhood-months and neighbourhoods per city to detect missing or sparse data.

    One row per city present in the fact tables.
    """
    facts = QueryInputs(spark, data_dir).facts(
        "fact_neighborhood_month", "fact_host_summary"
    )
    return quality.rows_per_city(*facts.values())


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value ranges of occupancy, host count, total listings and listings per host.

    Returns a single row for spotting out-of-range values.
    """
    facts = QueryInputs(spark, data_dir).facts(
        "fact_neighborhood_month", "fact_host_summary"
    )
    return quality.compute_value_ranges(*facts.values())


def dq_listings_per_host_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and recomputed listings per host, and log a 20-row preview.

    One row per neighbourhood. The values differ where hosts also have listings elsewhere.
    """
    host_summary_df = QueryInputs(spark, data_dir).fact("fact_host_summary")
    comparison_df = checkpointed(quality.recheck_listings_per_host(host_summary_df))
    log_preview("listings per host", comparison_df, 20)
    return comparison_df


def dq_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw and silver layers per snapshot.

    Silver rows equal raw rows minus dropped rows plus rows added by join fan-out. Also counts rows
    with a missing tract or income.
    """
    inputs = QueryInputs(spark, data_dir)
    raw_df = inputs.table("listings_raw")
    cities = inputs.cities()
    return quality.reconcile_layers(raw_df, inputs.silver(), cities)


def dq_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between snapshots to detect source changes.

    One row per snapshot and column, starting from each city's second snapshot.
    """
    return drift.compute_value_drift(QueryInputs(spark, data_dir).table("listings_raw"))
