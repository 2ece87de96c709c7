"""Schemas of the input tables and stored layers, as ``{name: SQL type}`` mappings."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lodgelens.functions.sql import identifier

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{identifier(name)} {sql_type}" for name, sql_type in schema.items()
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = (
        f"cast(NULL AS {sql_type}) AS {identifier(name)}"
        for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small config or report DataFrame via Arrow, so reading it starts no Python task."""
    records = [dict(zip(schema, row)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), to_ddl(schema))


# Listing file columns in their usual order, with their types after cleaning.
LISTING_FILE_TYPES = {
    "id": "bigint",
    "last_scraped": "string",
    "listing_name": "string",
    "description": "string",
    "host_id": "bigint",
    "neighbourhood": "string",
    "neighbourhood_cleansed": "string",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "accommodates": "int",
    "price": "string",
    "minimum_nights": "string",
    "availability_365": "int",
    "number_of_reviews": "bigint",
    "estimated_occupancy_l365d": "double",
    "estimated_revenue_l365d": "double",
    "license": "string",
    "reviews_per_month": "double",
}
LISTING_FILE_COLUMNS = tuple(LISTING_FILE_TYPES)
LISTING_NUMERIC_TYPES = {
    name: sql_type
    for name, sql_type in LISTING_FILE_TYPES.items()
    if sql_type != "string"
}

# Room type values as they appear in the listing files.
ENTIRE_HOME = "Entire home/apt"
ROOM_TYPES = (ENTIRE_HOME, "Private room", "Shared room", "Hotel room")

SNAPSHOT_SCHEMA = {"city": "string", "snapshot_date": "date"}
SNAPSHOT_KEY = tuple(SNAPSHOT_SCHEMA)
NEIGHBOURHOOD_KEY = ("city", "neighbourhood_cleansed")
NEIGHBOURHOOD_MONTH_KEY = (*NEIGHBOURHOOD_KEY, "year", "month")

# Holds the values of CSV columns that are not declared in any schema.
EXTRA_COLUMNS_SCHEMA = {"extra_columns": "map<string,string>"}

RAW_LISTINGS_SCHEMA = {
    **dict.fromkeys(LISTING_FILE_COLUMNS, "string"),
    **SNAPSHOT_SCHEMA,
}

INPUT_SCHEMAS = {
    "listings_raw": RAW_LISTINGS_SCHEMA,
    "listing_deliveries": {
        "delivery_id": "bigint",
        "sent_at": "timestamp_ntz",
        **RAW_LISTINGS_SCHEMA,
    },
    "listing_files": {
        "file_id": "bigint",
        **SNAPSHOT_SCHEMA,
        "arrived_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "tract_shapes": {
        "geoid": "string",
        "shape_set": "string",
        "namelsad": "string",
        "aland": "bigint",
        "awater": "bigint",
        "geometry_wkt": "string",
    },
    "tract_shapefiles": {
        "shapefile_id": "bigint",
        "shape_set": "string",
        "shp": "binary",
        "dbf": "binary",
    },
    "tract_income_raw": {
        "geo_id": "string",
        "income_file": "string",
        "geo_name": "string",
        "b19013_001e": "string",
        "b19013_001m": "string",
    },
    "city_sources": {
        "city": "string",
        "city_code": "string",
        "shape_set": "string",
        "prior_shape_set": "string",
        "income_file": "string",
    },
    "snapshot_manifest": SNAPSHOT_SCHEMA,
}

SILVER_SCHEMA = {
    "listing_id": LISTING_FILE_TYPES["id"],
    **{name: sql_type for name, sql_type in LISTING_FILE_TYPES.items() if name != "id"},
    **SNAPSHOT_SCHEMA,
    "neighbourhood_key": "string",
    "tract_geoid": "string",
    "median_income": "double",
}

FACT_SCHEMAS = {
    "fact_neighborhood_month": {
        "city": "string",
        "neighbourhood_cleansed": "string",
        "year": "int",
        "month": "int",
        "listing_count": "bigint",
        "review_count": "bigint",
        "avg_reviews_per_month": "double",
        "avg_availability_365": "double",
        "avg_estimated_occupancy": "double",
        "median_income": "double",
    },
    "fact_host_summary": {
        "city": "string",
        "neighbourhood_cleansed": "string",
        "host_count": "bigint",
        "total_listings": "bigint",
        "avg_listings_per_host": "double",
        "largest_host_size": "bigint",
    },
    "fact_listing_summary": {
        "listing_id": "bigint",
        "city": "string",
        "neighbourhood_cleansed": "string",
        "year": "int",
        "month": "int",
        "room_type": "string",
        "accommodates": "int",
        "number_of_reviews": "bigint",
        "reviews_per_month": "double",
        "availability_365": "int",
        "estimated_occupancy_l365d": "double",
        "estimated_revenue_l365d": "double",
    },
}
