"""Logistic regression model for the probability that a listing is delisted by the next snapshot."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.models.features import damped, flag, with_features
from lodgelens.operators.sizing import broadcast_if_small
from lodgelens.plans.lifecycle import listing_history_window
from lodgelens.schemas import SNAPSHOT_KEY
from lodgelens.storage.folder import Folder
from lodgelens.storage.scratch import checkpointed

# Number of score bins used to compute AUC. Scores in the same bin count as ties.
RISK_STEPS = 10_000

_HISTORY_FEATURES = (
    damped("sightings"),
    damped("review_gain"),
    flag("review_gain IS NULL"),
)


def with_outcomes(observations: DataFrame) -> DataFrame:
    """Add history features, the ``departed`` label and ``data_split`` to each observation.

    The split is chronological to match how the model is used: a city's latest snapshot is
    'unlabelled', the previous one is 'test', and all earlier ones are 'train'.
    """
    history_window = listing_history_window()
    reviews = F.col("number_of_reviews").cast("double")
    history_df = checkpointed(
        observations.select(
            "*",
            F.row_number().over(history_window).alias("sightings"),
            (reviews - F.lag(reviews).over(history_window)).alias("review_gain"),
            F.lead("snapshot_date").over(history_window).alias("next_seen"),
        )
    )
    latest_first = Window.partitionBy("city").orderBy(F.desc("snapshot_date"))
    rank = F.row_number().over(latest_first)
    split = F.when(rank == 1, "unlabelled").when(rank == 2, "test").otherwise("train")
    snapshots = history_df.select(*SNAPSHOT_KEY).distinct()
    calendar = snapshots.withColumns(
        {
            "next_snapshot": F.lag("snapshot_date").over(latest_first),
            "data_split": split,
        }
    )
    return history_df.join(broadcast_if_small(calendar), list(SNAPSHOT_KEY)).selectExpr(
        "* EXCEPT (next_seen, next_snapshot)",
        "if(next_snapshot IS NULL, NULL, NOT next_seen <=> next_snapshot) AS departed",
    )


def train(listings: DataFrame, model_folder: Folder) -> bool:
    """Fit the model on the 'train' split and save it. Return False if the split is empty."""
    train_df = listings.filter("data_split = 'train'")
    if train_df.isEmpty():
        return False
    train_df = with_features(train_df, _HISTORY_FEATURES).selectExpr(
        "features", "double(departed) AS label"
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    estimator.fit(train_df).write().overwrite().save(model_folder.path)
    return True


def score(listings: DataFrame, model_folder: Folder | None) -> DataFrame:
    """Add ``departure_risk`` using the saved model, defaulting to 0.5 if there is no model."""
    if model_folder is None:
        return listings.withColumn("departure_risk", F.lit(0.5))
    model = LogisticRegressionModel.load(model_folder.path)
    risk = vector_to_array(F.col("probability"))[1].alias("departure_risk")
    return model.transform(with_features(listings, _HISTORY_FEATURES)).select(
        *listings.columns, risk
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the row count and ROC AUC of the 'test' split, giving tied scores half credit."""
    bins = (
        predictions.filter("data_split = 'test'")
        .groupBy(
            "data_split", F.floor(F.col("departure_risk") * RISK_STEPS).alias("step")
        )
        .agg(
            F.count_if("departed").alias("gone"),
            F.count_if(~F.col("departed")).alias("stayed"),
        )
    )
    cumulative_window = Window.partitionBy("data_split").orderBy("step")
    negatives_below = F.sum("stayed").over(cumulative_window) - F.col("stayed") / 2
    return bins.withColumn("outscored", negatives_below).selectExpr(
        "coalesce(sum(gone + stayed), 0) AS test_rows",
        "try_divide(sum(gone * outscored), double(sum(gone)) * sum(stayed)) AS auc",
    )
