"""Market analysis queries for hosts, churn, demand, revenue, prices and permits."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans import hosts, lifecycle, permits, prices, revenue
from lodgelens.queries.inputs import QueryInputs


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's portfolio size and geographic coverage.

    One row per host, with listing, city and neighbourhood counts and first and last seen dates.
    """
    return hosts.compute_host_portfolios(QueryInputs(spark, data_dir).clean())


def host_local_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration per neighbourhood and snapshot from hosts' local listing counts.

    Returns the top host's share, the Herfindahl index, and the share of multi-listing hosts.
    """
    observations_df = QueryInputs(spark, data_dir).observations(
        up_to="neighbourhood_cleansed"
    )
    return hosts.compute_local_concentration(observations_df)


def host_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts that share listings or permits into operators.

    One row per host. Detects portfolios split across accounts, which per-host counts miss.
    """
    return hosts.group_hosts_by_operator(QueryInputs(spark, data_dir).clean())


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split supply growth between snapshots into new, retained, reactivated and churned listings.

    One row per snapshot. A stable total can hide high turnover.
    """
    return lifecycle.compute_churn(QueryInputs(spark, data_dir).observations())


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each cohort of new listings.

    One row per city, first snapshot, room type and later snapshot. A listing that reappears after a
    gap counts as retained again.
    """
    return lifecycle.compute_cohort_retention(
        QueryInputs(spark, data_dir).observations(up_to="room_type")
    )


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reviews gained between snapshots per neighbourhood.

    Review totals mostly reflect a listing's age, whereas their growth reflects current demand.
    """
    observations_df = QueryInputs(spark, data_dir).observations(
        up_to="number_of_reviews"
    )
    return lifecycle.compute_review_velocity(observations_df)


def same_listing_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth for listings present in both years.

    One row per neighbourhood and month. Unlike a change in average revenue, this is unaffected by
    listing churn.
    """
    return revenue.compute_same_listing_growth(
        QueryInputs(spark, data_dir).observations()
    )


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high revenue outliers that distort the averages in the marts.

    One row per observation more than three interquartile ranges above the upper quartile of its
    city, snapshot and room type.
    """
    return revenue.find_outliers(QueryInputs(spark, data_dir).observations())


def top_earning_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five current listings by revenue in each neighbourhood.

    Includes each listing's share of total neighbourhood revenue.
    """
    return revenue.get_top_earners(QueryInputs(spark, data_dir).current())


def nightly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a same-listing nightly price index per city and room type.

    One row per snapshot, with the change since the previous one and an index that starts at 100.
    """
    return prices.price_index(QueryInputs(spark, data_dir).clean())


def permit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current short-stay listings by permit status: own, shared or none.

    One row per neighbourhood, including revenue earned without a permit to help prioritise
    enforcement.
    """
    return permits.compute_permit_compliance(QueryInputs(spark, data_dir).clean())
