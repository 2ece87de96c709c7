"""Ingestion, validation and cleaning of source data."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans import income, intake, listings
from lodgelens.queries.inputs import QueryInputs
from lodgelens.sources.income_csv import read_income_files
from lodgelens.sources.landing import (
    land_income_files,
    land_listing_files,
    create_landing_folder,
)
from lodgelens.sources.listing_csv import BRONZE_SCHEMA, read_listing_files
from lodgelens.storage.parquet import overwrite_and_read
from lodgelens.storage.scratch import resolve_output_folder


def bronze_csv_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the listing files as gzip CSV and read them as strings using each file's header.

    Returns one row per record, tagged with its file and snapshot. Columns missing from a file are
    null. Nothing is cast or dropped at this stage.
    """
    landing = create_landing_folder(resolve_output_folder(spark, output_dir))
    land_listing_files(QueryInputs(spark, data_dir).table("listing_files"), landing)
    return read_listing_files(landing).selectExpr(*BRONZE_SCHEMA)


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, reordered and unknown columns in each snapshot's file headers.

    Returns one row per snapshot and column name. Run it before a load, since a renamed column would
    otherwise be silently read as null.
    """
    return intake.detect_schema_drift(
        QueryInputs(spark, data_dir).table("listing_files")
    )


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected snapshots with those loaded, delivered or pending as files.

    Returns one row per snapshot found in any of the tables, so that missing or unexpected snapshots
    can be detected before a run starts.
    """
    table_names = (
        "snapshot_manifest",
        "listings_raw",
        "listing_deliveries",
        "listing_files",
    )
    return intake.compute_manifest_coverage(
        *map(QueryInputs(spark, data_dir).table, table_names)
    )


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed listing records that have valid coordinates.

    Returns one row per record, including duplicates. In numeric columns, values that are not plain
    numbers become null; implausible numbers are kept.
    """
    return QueryInputs(spark, data_dir).clean()


def listing_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the full records rejected by cleaning, and list each with its reason.

    Returns one row per rejected record. Together with ``listings_clean``, these account for every
    row in the raw table.
    """
    rejected = listings.get_rejected_listings(
        QueryInputs(spark, data_dir).table("listings_raw")
    )
    quarantined = overwrite_and_read(
        rejected, resolve_output_folder(spark, output_dir) / "quarantine"
    )
    return quarantined.select(
        "id", "city", "snapshot_date", "latitude", "longitude", "reason"
    )


def listing_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per snapshot and numeric column.

    Cleaning silently converts both to null. This report distinguishes them and includes a sample
    unparseable value.
    """
    return intake.count_parse_failures(
        QueryInputs(spark, data_dir).table("listings_raw")
    )


def listing_snapshots_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listing records to one row per city, snapshot and listing.

    The most recently scraped record is kept in full, and ``copies`` is the record count before
    deduplication. Reports that track individual listings start from these rows.
    """
    return QueryInputs(spark, data_dir).observations()


def neighbourhood_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of neighbourhood names and map each to its canonical spelling.

    Returns one row per city and spelling. The fact tables group by the exact string, so they treat
    variants in case or whitespace as separate neighbourhoods.
    """
    return listings.find_neighbourhood_spellings(QueryInputs(spark, data_dir).clean())


def tract_income_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the census income rows into a tract ID and a numeric median income.

    Returns one row per tract-level input row. Top-coded incomes keep their numeric value, and
    suppressed incomes are null.
    """
    return income.clean_income(QueryInputs(spark, data_dir).table("tract_income_raw"))


def income_csv_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the census income rows as CSV files and read tract IDs and incomes from them.

    Returns the same rows as ``tract_income_clean``. Columns are resolved from each file's header,
    and label rows are skipped wherever they appear.
    """
    landing = create_landing_folder(resolve_output_folder(spark, output_dir))
    land_income_files(QueryInputs(spark, data_dir).table("tract_income_raw"), landing)
    return income.clean_income(read_income_files(landing))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery with the snapshot version that it replaces.

    Returns one row per delivery and snapshot, with counts of added, removed, changed and unchanged
    listings.
    """
    inputs = QueryInputs(spark, data_dir)
    delivered = listings.clean_listings(inputs.table("listing_deliveries"))
    return intake.compute_redelivery_diff(inputs.clean(), delivered)
