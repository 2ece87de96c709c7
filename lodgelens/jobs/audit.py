"""Run data quality checks on the gold fact tables."""

from pyspark.sql import DataFrame

from lodgelens.jobs.concurrency import run_concurrently
from lodgelens.jobs.lake import Lake
from lodgelens.plans import quality
from lodgelens.storage.parquet import overwrite_and_read


def audit_gold(lake: Lake) -> dict[str, DataFrame]:
    """Write each check's results to ``quality/<check>`` in the lake and return them by name."""
    facts = lake.read_gold()
    neighborhood_month_df = facts["fact_neighborhood_month"]
    hosts_df = facts["fact_host_summary"]
    listings_df = facts["fact_listing_summary"]
    checks = {
        "listing_null_percent": quality.compute_listing_null_percent(listings_df),
        "listing_rows_per_month": quality.count_listing_rows_per_month(listings_df),
        "listing_month_uniqueness": quality.check_listing_month_uniqueness(listings_df),
        "neighborhood_null_share": quality.compute_neighborhood_null_share(
            neighborhood_month_df
        ),
        "host_null_share": quality.compute_host_null_share(hosts_df),
        "duplicate_keys": quality.duplicate_keys(facts),
        "rows_per_city": quality.rows_per_city(neighborhood_month_df, hosts_df),
        "value_ranges": quality.compute_value_ranges(neighborhood_month_df, hosts_df),
        "listings_per_host_recheck": quality.recheck_listings_per_host(hosts_df),
    }
    report_dir = lake.folder / "quality"
    results = run_concurrently(
        report_dir.spark,
        lambda name: overwrite_and_read(checks[name], report_dir / name),
        checks,
    )
    return dict(zip(checks, results))


def get_integrity_errors(check_results: dict[str, DataFrame]) -> list[str]:
    """Return ``audit_gold`` failures that source data cannot cause and that require a gold rebuild."""
    violations = {
        "an aggregated fact holds a key twice": check_results["duplicate_keys"].filter(
            "fact_name != 'fact_listing_summary'"
        ),
        "the neighbourhood and host facts disagree about a city": check_results[
            "rows_per_city"
        ].filter("neighborhoods = 0 OR row_count < neighborhoods"),
    }
    return [message for message, df in violations.items() if not df.isEmpty()]
