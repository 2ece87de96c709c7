"""Data quality checks on incoming data before it is loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.parsing import strip_quotes
from lodgelens.operators.joins import join_null_safe, union_by_name
from lodgelens.operators.profiling import count_by_key
from lodgelens.operators.sizing import broadcast_if_small
from lodgelens.plans.listings import cast_numeric_sql
from lodgelens.schemas import LISTING_FILE_COLUMNS, LISTING_NUMERIC_TYPES, SNAPSHOT_KEY

# Columns compared to detect whether a delivery changed a listing.
_DIFF_COLUMNS = ("host_id", "latitude", "longitude", "room_type", "number_of_reviews")


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report how many file headers contain each column, and at which positions, per snapshot."""
    first_line = F.regexp_replace(F.substring_index("csv_text", "\n", 1), r"\r\z", "")
    headers = (
        count_by_key(
            files.withColumn("header", first_line), [*SNAPSHOT_KEY, "header"], "files"
        )
        .filter("header != ''")
        .withColumn(
            "names",
            F.expr(f"transform(split(header, ','), part -> {strip_quotes('part')})"),
        )
    )
    expected_columns = F.lit(list(LISTING_FILE_COLUMNS))
    column_name = F.col("column_name")
    is_present = F.array_contains("names", column_name)
    first_position = F.when(is_present, F.array_position("names", column_name))
    last_position = F.when(
        is_present,
        F.size("names") + 1 - F.array_position(F.reverse("names"), column_name),
    )
    column_stats = (
        headers.withColumn(
            "column_name", F.explode(F.array_union(expected_columns, "names"))
        )
        .groupBy(*SNAPSHOT_KEY, column_name)
        .agg(
            F.sum("files").alias("files_checked"),
            F.sum(F.when(is_present, F.col("files")).otherwise(0)).alias("files_with"),
            F.min(first_position).cast("int").alias("min_position"),
            F.max(last_position).cast("int").alias("max_position"),
        )
    )
    # Every file is checked for the expected columns, so the maximum equals the total file count.
    total_files = F.max("files_checked").over(Window.partitionBy(*SNAPSHOT_KEY))
    return column_stats.select(
        *SNAPSHOT_KEY,
        column_name,
        F.array_contains(expected_columns, column_name).alias("expected"),
        "files_with",
        (total_files - F.col("files_with")).alias("files_without"),
        "min_position",
        "max_position",
    )


def compute_manifest_coverage(
    manifest: DataFrame,
    raw_listings: DataFrame,
    deliveries: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Classify each expected or received snapshot as loaded, waiting, missing or unlisted."""
    sources = {
        "listed": manifest,
        "loaded_rows": raw_listings,
        "deliveries": deliveries.select(*SNAPSHOT_KEY, "delivery_id").distinct(),
        "files": files,
    }
    source_flags = union_by_name(
        df.select(*SNAPSHOT_KEY, F.lit(True).alias(name))
        for name, df in sources.items()
    )
    counts = source_flags.groupBy(*SNAPSHOT_KEY).agg(
        *(F.count(name).alias(name) for name in sources)
    )
    status_sql = """CASE
        WHEN listed = 0 THEN 'unlisted'
        WHEN loaded_rows > 0 THEN 'loaded'
        WHEN deliveries + files > 0 THEN 'waiting'
        ELSE 'missing' END"""
    return counts.withColumn("status", F.expr(status_sql)).drop("listed")


def count_parse_failures(raw_listings: DataFrame) -> DataFrame:
    """Count null, malformed and valid values per snapshot and numeric column, with a sample failure."""
    parse_result_exprs = [
        f"""struct({name} IS NOT NULL AS present, if({cast_numeric_sql(name)} IS NULL, {name}, NULL) AS fault)
            AS {name}"""
        for name in LISTING_NUMERIC_TYPES
    ]
    # Most records share the same parse results. Counting these patterns first is a fast hash
    # aggregate that leaves few rows for the 10x unpivot and the sort-based min over strings.
    patterns = raw_listings.selectExpr(*SNAPSHOT_KEY, *parse_result_exprs)
    patterns = count_by_key(patterns, patterns.columns, "records")
    return (
        patterns.unpivot([*SNAPSHOT_KEY, "records"], None, "column_name", "verdict")
        .select("*", "verdict.*")
        .groupBy(*SNAPSHOT_KEY, "column_name")
        .agg(
            F.expr("sum(if(present, 0, records))").alias("null_rows"),
            F.expr("sum(if(fault IS NULL, 0, records))").alias("malformed_rows"),
            F.expr("sum(if(present AND fault IS NULL, records, 0))").alias(
                "valid_rows"
            ),
            F.min("fault").alias("example"),
        )
    )


def compute_redelivery_diff(loaded: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count the listings each delivery adds, removes and changes relative to the previous version.

    Both inputs must be cleaned listings. The old and new versions are tagged and aggregated
    together instead of joined, so duplicate records cannot cause join fan-out.
    """
    versions = delivered.filter("listing_id IS NOT NULL").withColumnRenamed(
        "delivery_id", "edition"
    )
    delivery_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy("delivery_id")
    version_tags = (
        versions.selectExpr(*SNAPSHOT_KEY, "edition AS delivery_id")
        .distinct()
        .withColumn("replaces_delivery_id", F.lag("delivery_id").over(delivery_window))
        .selectExpr(
            "*",
            "stack(2, delivery_id, true, replaces_delivery_id, false) AS (edition, is_new)",
        )
    )
    comparison_key = ["delivery_id", *SNAPSHOT_KEY, "replaces_delivery_id"]
    records = union_by_name([loaded.filter("listing_id IS NOT NULL"), versions])
    variants = (
        join_null_safe(
            records, broadcast_if_small(version_tags), [*SNAPSHOT_KEY, "edition"]
        )
        .groupBy(*comparison_key, "listing_id", *_DIFF_COLUMNS)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
    )
    in_new, in_old = F.col("in_new"), F.col("in_old")
    listing_diffs = variants.groupBy(*comparison_key, "listing_id").agg(
        F.bool_or(in_new).alias("in_new"),
        F.bool_or(in_old).alias("in_old"),
        F.every(in_new & in_old).alias("same"),
    )
    return listing_diffs.groupBy(*comparison_key).agg(
        F.count_if(~in_old).alias("added"),
        F.count_if(~in_new).alias("removed"),
        F.count_if(in_new & in_old & ~F.col("same")).alias("changed"),
        F.count_if("same").alias("unchanged"),
    )
