"""Build feature vectors from listing attributes, handling missing values and outliers."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.sql import literal
from lodgelens.schemas import ROOM_TYPES

_NUMERIC_COLUMNS = (
    "accommodates",
    "number_of_reviews",
    "reviews_per_month",
    "estimated_occupancy_l365d",
)


def damped(column: str) -> str:
    """Return SQL for a log1p transform that limits outlier influence. Nulls and negatives give 0."""
    return f"log1p(greatest({column}, 0))"


def flag(condition: str) -> str:
    """Return SQL for an indicator that is 1 if the condition is true and 0 if false or null."""
    return f"if({condition}, 1D, 0D)"


def deviation(column: str) -> Column:
    """Return the population standard deviation, exactly 0 for a constant despite rounding error."""
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(0.0)


def with_features(listings: DataFrame, extra_features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector built from listing attributes and ``extra_features``.

    Price and revenue are excluded. The transform is stateless, so training and scoring always use
    the same features.
    """
    exprs = [
        *map(damped, _NUMERIC_COLUMNS),
        *(
            flag(f"{column} IS NULL")
            for column in (*_NUMERIC_COLUMNS, "availability_365")
        ),
        flag("number_of_reviews = 0"),
        flag("estimated_occupancy_l365d = 0"),
        "least(greatest(availability_365, 0), 365) / 365",
        *(flag(f"room_type = {literal(room_type)}") for room_type in ROOM_TYPES),
        *extra_features,
    ]
    return listings.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(exprs)})"))
    )
