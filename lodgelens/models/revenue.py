"""Log-linear regression model for a listing's annual revenue.

Revenue is booked nights times a rate that depends on size and room type, so it is roughly linear in
log space. Fitting log revenue also reduces the influence of outliers and predicts the median, which
keeps the mean absolute error low.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.models.features import damped, flag, with_features
from lodgelens.storage.folder import Folder

# Listings whose id is a multiple of this are held out as the test set.
TEST_SPLIT_MODULUS = 7
MAX_LOG_REVENUE = 30

# Use reviews per month as a proxy when occupancy is missing.
_EXTRA_TERMS = [
    f"{flag('estimated_occupancy_l365d IS NULL')} * {term}"
    for term in (damped("reviews_per_month"), flag("reviews_per_month > 0"))
]


def with_split(listings: DataFrame) -> DataFrame:
    """Rename the target to ``actual_revenue`` and add ``data_split`` (train, test or unlabelled)."""
    split = (
        F.when(F.isnull("actual_revenue"), "unlabelled")
        .when(F.col("listing_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labelled = listings.withColumnRenamed("estimated_revenue_l365d", "actual_revenue")
    return labelled.withColumn("data_split", split)


def train(listings: DataFrame, model_folder: Folder) -> bool:
    """Fit the model on the 'train' split and save it. Return False if the split is empty."""
    train_df = listings.filter("data_split = 'train'")
    if train_df.isEmpty():
        return False
    label = F.expr(damped("actual_revenue")).alias("label")
    train_df = with_features(train_df, _EXTRA_TERMS).select("city", "features", label)
    # One-hot encode the city because rates differ between cities. Unseen cities encode as all zeros.
    stages = [
        StringIndexer(inputCol="city", outputCol="city_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="city_number", outputCol="city_flags"),
        VectorAssembler(inputCols=["features", "city_flags"], outputCol="terms"),
        LinearRegression(featuresCol="terms", regParam=1e-3),
    ]
    Pipeline(stages=stages).fit(train_df).write().overwrite().save(model_folder.path)
    return True


def score(listings: DataFrame, model_folder: Folder | None) -> DataFrame:
    """Add ``predicted_revenue`` using the saved model, defaulting to 0 if there is no model."""
    if model_folder is None:
        return listings.withColumn("predicted_revenue", F.lit(0.0))
    model = PipelineModel.load(model_folder.path)
    revenue = f"round(expm1(least(greatest(prediction, 0), {MAX_LOG_REVENUE})), 2)"
    predictions = model.transform(with_features(listings, _EXTRA_TERMS))
    return predictions.selectExpr(*listings.columns, f"{revenue} AS predicted_revenue")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the 'test' mean absolute error of the model and of a training-median baseline."""
    actual = F.col("actual_revenue")
    median = (
        predictions.filter("data_split = 'train'")
        .agg(F.approx_percentile(actual, 0.5))
        .first()[0]
    )
    return predictions.filter("data_split = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(actual - F.col("predicted_revenue"))).alias("model_error"),
        F.avg(F.abs(actual - (median or 0.0))).alias("baseline_error"),
    )
