"""Market segments: k-means clusters of neighbourhoods across all cities."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lodgelens.functions.sql import literal
from lodgelens.models.features import deviation
from lodgelens.schemas import NEIGHBOURHOOD_KEY, create_small_df
from lodgelens.storage.folder import Folder
from lodgelens.storage.parquet import overwrite_and_read
from lodgelens.storage.scratch import checkpointed

FEATURES = (
    "listing_count",
    "avg_reviews_per_month",
    "avg_availability_365",
    "avg_estimated_occupancy",
    "median_income",
)

_MODEL_SCHEMA = {
    "feature": "string",
    "mean": "double",
    "deviation": "double",
    "centres": "array<double>",
}

Point = list[float]


def segment_neighbourhoods(
    latest_months: DataFrame, model_folder: Folder, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each neighbourhood's ``segment`` and its ``distance`` to the segment centroid.

    Neighbourhoods with missing features are dropped, and features are standardised before
    clustering. The model is saved to ``model_folder`` as one row per feature, with its ``mean``,
    standard ``deviation`` and standardised centroid coordinates (``centres``).
    """
    features_df = checkpointed(
        latest_months.select(*NEIGHBOURHOOD_KEY, *FEATURES).dropna()
    )
    scaling_stats = _compute_scaling_stats(features_df)
    z_scores = ", ".join(
        (
            f"({name} - {literal(stats.mean)}) / {literal(stats.deviation)}"
            if stats.deviation
            else "0D"
        )
        for name, stats in scaling_stats.items()
    )
    points = features_df.selectExpr(*NEIGHBOURHOOD_KEY, f"array({z_scores}) AS point")
    if points.isEmpty():
        return points.selectExpr(*NEIGHBOURHOOD_KEY, "0 AS segment", "0D AS distance")

    vectors = points.select(array_to_vector(points["point"]).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    assignments, centroids = _refine_clusters(points, centroids, num_clusters)
    _save_model(scaling_stats, centroids, model_folder)
    return assignments.selectExpr(
        *NEIGHBOURHOOD_KEY,
        "segment",
        f"sqrt({_squared_distances(centroids)}[segment]) AS distance",
    )


def _compute_scaling_stats(df: DataFrame) -> dict[str, Row]:
    moments = [
        F.struct(F.avg(name).alias("mean"), deviation(name).alias("deviation")).alias(
            name
        )
        for name in FEATURES
    ]
    return df.agg(*moments).first().asDict()


def _refine_clusters(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> tuple[DataFrame, list[Point]]:
    """Assign points to the nearest centroid and return the assignments and exact cluster means.

    k-means can leave clusters empty. While a cluster is empty and some point differs from its
    centroid, the farthest point becomes a new centroid.
    """
    mean = F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(FEATURES))))
    while True:
        distances = _squared_distances(centroids)
        assignments = points.selectExpr(
            "*",
            f"array_min({distances}) AS misfit",
            f"int(array_position({distances}, misfit)) - 1 AS segment",
        )
        summary = assignments.groupBy("segment").agg(
            (F.min("point") < F.max("point")).alias("mixed"),
            mean.alias("mean"),
            F.max("misfit").alias("misfit"),
            F.max_by("point", "misfit").alias("worst"),
        )
        clusters = sorted(summary.take(num_clusters))
        centroids = [
            cluster.mean if cluster.mixed else cluster.worst for cluster in clusters
        ]
        splittable = [cluster for cluster in clusters if cluster.mixed]
        if len(clusters) < num_clusters and splittable:
            centroids.append(max(splittable, key=lambda cluster: cluster.misfit).worst)
        elif clusters[-1].segment == len(clusters) - 1:
            return assignments, centroids


def _squared_distances(centroids: list[Point]) -> str:
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {literal(value)}, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _save_model(
    scaling_stats: dict[str, Row], centroids: list[Point], folder: Folder
) -> None:
    rows = [
        (name, *scaling_stats[name], list(values))
        for name, values in zip(FEATURES, zip(*centroids))
    ]
    overwrite_and_read(
        create_small_df(folder.spark, rows, _MODEL_SCHEMA).coalesce(1), folder
    )
