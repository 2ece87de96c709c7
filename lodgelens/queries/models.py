"""Revenue, churn, occupancy and supply models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lodgelens.models import (
    delisting,
    forecast,
    income_effects,
    relisting,
    revenue,
    segments,
)
from lodgelens.plans import lifecycle
from lodgelens.plans.marts import get_latest_months
from lodgelens.queries.inputs import QueryInputs
from lodgelens.schemas import SNAPSHOT_KEY
from lodgelens.storage.folder import Folder
from lodgelens.storage.parquet import overwrite_and_read
from lodgelens.storage.scratch import checkpointed, resolve_output_folder

log = logging.getLogger(__name__)


def revenue_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an annual revenue model on listing features and score all current listings.

    One row per listing, including those with no reported revenue. Saves the model along with its
    holdout error and a baseline for comparison.
    """
    folder = resolve_output_folder(spark, output_dir) / "revenue_model"
    listings_df = checkpointed(
        revenue.with_split(QueryInputs(spark, data_dir).current())
    )
    is_trained = revenue.train(listings_df, folder / "model")
    scored_df = revenue.score(listings_df, folder / "model" if is_trained else None)
    _save_evaluation(revenue.evaluate(scored_df), folder)
    return scored_df.select(
        "city", "listing_id", "data_split", "actual_revenue", "predicted_revenue"
    )


def delisting_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict delisting by the next snapshot and score every observation.

    Features use no future data, to avoid leakage. Saves the model along with its ranking metrics
    on each city's last complete snapshot interval.
    """
    folder = resolve_output_folder(spark, output_dir) / "delisting_model"
    listings_df = delisting.with_outcomes(QueryInputs(spark, data_dir).observations())
    is_trained = delisting.train(listings_df, folder / "model")
    scored_df = delisting.score(listings_df, folder / "model" if is_trained else None)
    _save_evaluation(delisting.evaluate(scored_df), folder)
    return scored_df.select(
        *SNAPSHOT_KEY, "listing_id", "data_split", "departed", "departure_risk"
    )


def neighborhood_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster neighbourhoods across all cities into five market segments.

    One row per neighbourhood, clustered on its latest supply, demand, availability and income.
    Saves the centroids and scaling parameters.
    """
    latest_df = get_latest_months(
        QueryInputs(spark, data_dir).fact("fact_neighborhood_month")
    )
    return segments.segment_neighbourhoods(
        latest_df, resolve_output_folder(spark, output_dir) / "segments"
    )


def income_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate tract income with occupancy, revenue and reviews, per city and snapshot.

    Undefined correlations are null.
    """
    return income_effects.income_correlations(QueryInputs(spark, data_dir).silver())


def occupancy_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of occupancy on income, capacity and room type for each city.

    One row per city with the least-squares coefficients, which are null if there is no unique
    solution.
    """
    return income_effects.occupancy_regression(QueryInputs(spark, data_dir).silver())


def supply_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast listing count and occupancy for the next snapshot, with an 80% prediction interval.

    One row per neighbourhood that has listings in its city's latest month.
    """
    fact_df = checkpointed(QueryInputs(spark, data_dir).fact("fact_neighborhood_month"))
    return forecast.forecast_supply(fact_df)


def relisted_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes relisted under a new listing ID, with the evidence for each match.

    One row per new ID matched to a nearby delisted listing on text, host, permit and layout.
    """
    return relisting.match_relistings(QueryInputs(spark, data_dir).clean())


def home_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by home rather than listing ID, so relistings do not count as new supply.

    Has the same schema as ``listing_churn``, with IDs merged using ``relisted_listing_match``.
    """
    inputs = QueryInputs(spark, data_dir)
    matches_df = relisting.match_relistings(inputs.clean())
    return lifecycle.compute_churn(
        relisting.remap_to_home_ids(inputs.observations(), matches_df)
    )


def _save_evaluation(metrics_df: DataFrame, folder: Folder) -> None:
    """Save the evaluation metrics alongside the model and log them."""
    log.info(
        "%s: %s",
        folder.path,
        overwrite_and_read(metrics_df, folder / "evaluation").first().asDict(),
    )
