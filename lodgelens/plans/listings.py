"""Parse, validate and deduplicate raw listing records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.parsing import normalize_text, parse_number
from lodgelens.functions.sql import identifier
from lodgelens.operators.sizing import filter_by_keys
from lodgelens.schemas import LISTING_NUMERIC_TYPES, NEIGHBOURHOOD_KEY, SNAPSHOT_KEY

# Columns compared, in priority order, to choose which duplicate listing record to keep.
OBSERVATION_COLUMNS = (
    "last_scraped",
    "host_id",
    "neighbourhood_cleansed",
    "latitude",
    "longitude",
    "room_type",
    "accommodates",
    "number_of_reviews",
    "reviews_per_month",
    "availability_365",
    "estimated_occupancy_l365d",
    "estimated_revenue_l365d",
)


def cast_numeric_sql(column: str) -> str:
    """Return SQL that casts a raw column to its declared numeric type, or null if it is malformed."""
    return parse_number(column, LISTING_NUMERIC_TYPES[column])


def _valid_coordinates_sql(latitude: str, longitude: str) -> str:
    return f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)"


HAS_VALID_COORDINATES = _valid_coordinates_sql(
    cast_numeric_sql("latitude"), cast_numeric_sql("longitude")
)


def clean_listings(raw_listings: DataFrame) -> DataFrame:
    """Cast numeric columns, drop rows without valid coordinates and add ``neighbourhood_key``.

    Duplicates are kept, and columns outside the schema pass through unchanged.
    """
    # The generator makes Spark parse coordinates once, not in both the filter and the projection.
    coordinates_sql = f"inline(array(struct({cast_numeric_sql('latitude')} AS _y, {cast_numeric_sql('longitude')} AS _x)))"
    column_exprs = {
        name: f"{cast_numeric_sql(name)} AS {name}" for name in LISTING_NUMERIC_TYPES
    } | {
        "id": f"{cast_numeric_sql('id')} AS listing_id",
        "latitude": "_y AS latitude",
        "longitude": "_x AS longitude",
    }
    return (
        raw_listings.selectExpr("*", coordinates_sql)
        .filter(_valid_coordinates_sql("_y", "_x"))
        .selectExpr(
            *(
                column_exprs.get(name, identifier(name))
                for name in raw_listings.columns
            ),
            f"{normalize_text('coalesce(neighbourhood_cleansed, neighbourhood)')} AS neighbourhood_key",
        )
    )


def get_rejected_listings(raw_listings: DataFrame) -> DataFrame:
    """Return the raw records that ``clean_listings`` drops, with a rejection ``reason`` added."""
    reason_sql = f"""CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN {cast_numeric_sql("latitude")} IS NULL OR {cast_numeric_sql("longitude")} IS NULL THEN 'malformed'
        ELSE 'out_of_range' END"""
    return raw_listings.filter(f"NOT {HAS_VALID_COORDINATES}").withColumn(
        "reason", F.expr(reason_sql)
    )


def get_observation_columns_through(column: str) -> tuple[str, ...]:
    """Return ``OBSERVATION_COLUMNS`` up to and including ``column``.

    Later columns only break ties, so omitting them does not change the deduplicated values.
    """
    return OBSERVATION_COLUMNS[: OBSERVATION_COLUMNS.index(column) + 1]


def deduplicate_listings(
    listings: DataFrame, columns: tuple[str, ...] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Return one *observation* per city, snapshot and listing: its most recently scraped record.

    Keeps the record with the greatest ``columns`` and reports the record count as ``copies``. The
    max is partially aggregated map-side, so heavily duplicated records do not skew the shuffle.
    """
    # Spark uses a sort aggregate here, which is fastest when the first key has high cardinality.
    return (
        listings.filter("listing_id IS NOT NULL")
        .groupBy("listing_id", *SNAPSHOT_KEY)
        .agg(F.max(F.struct(*columns)).alias("best"), F.count("*").alias("copies"))
        .select(*SNAPSHOT_KEY, "listing_id", "best.*", "copies")
    )


def get_latest_snapshots(df: DataFrame) -> DataFrame:
    """Return the latest ``snapshot_date`` for each ``city``."""
    return df.groupBy("city").agg(F.max("snapshot_date").alias("snapshot_date"))


def filter_to_latest_snapshot(df: DataFrame) -> DataFrame:
    """Keep only the rows from each city's latest snapshot."""
    return filter_by_keys(df, get_latest_snapshots(df))


def current_listings(
    listings: DataFrame, columns: tuple[str, ...] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Return the observations in each city's latest snapshot. Older rows are pruned at scan time."""
    return deduplicate_listings(
        filter_to_latest_snapshot(listings.filter("listing_id IS NOT NULL")), columns
    )


def find_neighbourhood_spellings(listings: DataFrame) -> DataFrame:
    """Map each neighbourhood spelling to its most frequent variant, ignoring case and padding."""
    spellings = (
        listings.filter("neighbourhood_cleansed IS NOT NULL")
        .groupBy(*NEIGHBOURHOOD_KEY)
        .agg(
            F.expr(normalize_text("neighbourhood_cleansed")).alias("neighbourhood_key"),
            F.count("*").alias("row_count"),
        )
    )
    variant_window = Window.partitionBy("city", "neighbourhood_key")
    frequency_order = F.struct(-F.col("row_count"), "neighbourhood_cleansed")
    return spellings.select(
        "*",
        F.count("*").over(variant_window).alias("spellings"),
        F.min_by("neighbourhood_cleansed", frequency_order)
        .over(variant_window)
        .alias("preferred_name"),
    )
