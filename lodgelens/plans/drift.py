"""Distribution drift detection between consecutive snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_number, parse_price
from lodgelens.operators.profiling import count_by_key
from lodgelens.plans.lifecycle import with_previous_snapshot_date
from lodgelens.plans.listings import cast_numeric_sql
from lodgelens.schemas import LISTING_NUMERIC_TYPES, ROOM_TYPES, SNAPSHOT_KEY

# Numeric columns monitored for drift, mapped to the SQL that parses them from a raw record.
MONITORED_MEASURES = {
    **{
        name: cast_numeric_sql(name)
        for name in LISTING_NUMERIC_TYPES
        if name not in ("id", "host_id")
    },
    "price": parse_price("price"),
    "minimum_nights": parse_number("minimum_nights", "int"),
}

# A column has drifted if more than this fraction of its values would have to change buckets to
# match the previous distribution.
DRIFT_THRESHOLD = 0.25


def compute_value_drift(
    raw: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Measure distribution drift per snapshot and column against the city's previous snapshot.

    This catches what header checks cannot: a column that arrives empty or in a different unit.
    Values are binned into log2 buckets, plus one for null, and ``shift`` is the total variation
    distance between the two histograms, from 0 to 1. Raw records are used because cleaning would
    drop an entire snapshot with missing coordinates.
    """
    measure_exprs = (f"{sql} AS {name}" for name, sql in MONITORED_MEASURES.items())
    buckets = (
        raw.selectExpr(*SNAPSHOT_KEY, "room_type", *measure_exprs)
        .select(
            *SNAPSHOT_KEY,
            F.array_position(F.lit(list(ROOM_TYPES)), F.col("room_type")).alias(
                "room_type"
            ),
            *(_log2_bucket(name).alias(name) for name in MONITORED_MEASURES),
        )
        .unpivot(list(SNAPSHOT_KEY), None, "column_name", "bucket")
    )
    bucket_counts = count_by_key(buckets, buckets.columns)

    # From here on a snapshot has at most about two thousand buckets per column.
    histogram_window = Window.partitionBy(*SNAPSHOT_KEY, "column_name")
    bucket_window = Window.partitionBy("city", "column_name", "bucket").orderBy(
        "snapshot_date"
    )
    in_previous_snapshot = F.lag("snapshot_date").over(bucket_window) == F.col(
        "previous_date"
    )
    overlap = F.when(
        in_previous_snapshot, F.least("share", F.lag("share").over(bucket_window))
    ).otherwise(0.0)
    return (
        with_previous_snapshot_date(bucket_counts)
        .withColumn(
            "share", F.col("row_count") / F.sum("row_count").over(histogram_window)
        )
        .withColumn("overlap", overlap)
        .filter("previous_date IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "previous_date", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.when(F.isnull("bucket"), F.col("share")).otherwise(0.0)).alias(
                "null_share"
            ),
            F.round(1 - F.sum("overlap"), 12).alias("shift"),
        )
        .withColumn("drifted", F.col("shift") > threshold)
    )


def _log2_bucket(column: str) -> Column:
    """Return a signed log2 bucket: 0 for zero, 1 for magnitudes under 1, plus one per doubling."""
    exponent = F.floor(
        F.log2(F.greatest(F.abs(F.col(column).cast("double")), F.lit(0.5)))
    )
    return F.signum(column).cast("bigint") * (exponent + 2)
